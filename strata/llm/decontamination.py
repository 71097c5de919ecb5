"""Find benchmark questions in documents, also with other numbers, names and units.

A question that was re-parameterised keeps its template. So numbers, names and
units of both sides become typed placeholders before windows of words are
compared. Slots must then be filled consistently: one value of the question
has to stand for one value of the document throughout a copy.

A capital letter at the start of a sentence may belong to a name or not. So texts
are compared twice, with such words as they are and as names.

Questions that are too short for a window are compared whole, with the sentences
and phrases of a document that are as short.

All work on documents is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.fingerprints import COMMON_WORDS
from strata.llm.tables import read_table, saved

WINDOW = 5
MIN_SHARE = 0.8
# Benchmark windows are broadcast up to this number of rows (some 50 MB) and shuffled beyond it.
MAX_BROADCAST_WINDOWS = 1_000_000
_UNITS = ("mm|cm|km|m|mg|kg|g|ml|l|mph|kmh|ft|inches|inch|miles|mile|meters|metres|pounds|dollars|euros|cents|"
          "percent|seconds|minutes|hours|days|weeks|months|years")
_SLOT = "\u0001"  # marks a placeholder; its kind follows: u, n or a
_UNIT = rf"([0-9]) ?({_UNITS})(?!\p{{L}})"
_NUMBER = r"[0-9]+(?:[.,\u0002][0-9]+)*"
# A capital letter of any script inside a sentence starts a name.
_NAME = r"\p{Lu}(?<=[\p{Ll}0-9,;] .)\p{L}*"
# At the start of a sentence it may, unless the word is a common one. A pronoun changes with the name it stands for.
_OPENERS = COMMON_WORDS - {"he", "she"} | set("""
    how what when where which who whom whose why if there these those then each every all some many most after before
    during while because but so do does did can could will would should may find name give list state choose select
    calculate compute determine evaluate estimate solve simplify show prove explain describe write draw identify let
    suppose assume consider given wie was wann wo welche welcher welches wer warum wenn berechne bestimme nenne
    comment quand où quel quelle pourquoi combien si calculez trouvez cómo qué cuándo dónde cuál quién cuánto cuántos
    cuántas calcula encuentra
""".split())
# The letter comes first in the pattern, so that nothing else is tried at other places of a text.
_COMMON = "|".join(f"(?<={c})(?:{'|'.join(sorted(w[1:] for w in _OPENERS if w[0].upper() == c))})"
                   for c in sorted({w[0].upper() for w in _OPENERS}))
_OPENING_NAME = rf"\p{{Lu}}(?<!\p{{L}}.)(?!(?:{_COMMON})(?!\p{{L}}))\p{{L}}*"
# Windows that have openers as names need so many plain words, or any headline would match any other.
MIN_PLAIN_WORDS = 2
# What ends a sentence or phrase, so that a short question may begin or end there.
_PHRASE_END = r"[!?:;\r\n\"“”„«»()\[\]]+|\.(?=\s|$)"
_BREAK = r"[ \t\r\n.,!?\"'()\[\]{}<>:;*#$%&/\\|=+~^`_-]+"


def _marked(text: Column, with_values: bool = False) -> Column:
    """``text`` with placeholders; ``with_values`` keeps what each placeholder stands for after its kind."""
    name, unit, number = f"{_SLOT}a", f"$1 {_SLOT}u", f"{_SLOT}n"
    if with_values:  # a value must stay one word, so the points inside numbers change first
        text = F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", "\u0002")
        name, unit, number = name + "$0", unit + "$2", number + "$0"
    marked = F.regexp_replace(text, _NAME, name)
    return F.regexp_replace(F.regexp_replace(marked, _UNIT, unit), _NUMBER, number)


def _words(marked: Column, openers: bool = False, with_values: bool = False) -> Column:
    """Lower-case words of a marked text; with ``openers``, names that open sentences become placeholders too."""
    if openers:  # all other names are marked by now
        marked = F.regexp_replace(marked, _OPENING_NAME, f"{_SLOT}a" + ("$0" if with_values else ""))
    return F.split(F.lower(marked), _BREAK)


def with_windows(texts: DataFrame, words: Column) -> DataFrame:
    """Add ``hashes``: one for every run of five ``words``, in order; none for shorter texts.

    Hashes of neighbouring runs make those of longer ones: 1 and 1, 2 and 2, then 4 and 1.
    """
    def both(left: str, right: str, places: int) -> Column:
        later = F.slice(right, places + 1, F.size(right))
        return F.zip_with(left, later, lambda a, b: F.xxhash64(a, b))

    return (texts.withColumn("_words", words).withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
            .withColumn("_two", both("_one", "_one", 1)).withColumn("_four", both("_two", "_two", 2))
            .withColumn("hashes", F.slice(both("_four", "_one", 4), 1, F.greatest(F.size("_one") - 4, F.lit(0))))
            .drop("_words", "_one", "_two", "_four"))


def _both_windows(texts: DataFrame) -> DataFrame:
    """Add ``plain`` and ``named``: hashes of all windows of ``text``, without and with names that open sentences."""
    marked = texts.withColumn("_marked", _marked(F.col("text")))
    plain = with_windows(marked, _words(F.col("_marked"))).withColumnRenamed("hashes", "plain")
    named = with_windows(plain, _words(F.col("_marked"), True)).drop("_marked")
    # Inverted, so that windows match only windows of their own kind.
    return named.withColumn("named", F.transform("hashes", lambda h: F.bitwise_not(h))).drop("hashes")


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """One row for every window and kind: its place, ``hash``, and the plain hash as the ``window`` it counts for."""
    both = _both_windows(items).withColumn("words", _words(_marked(F.col("text")), True))

    def telling(at):
        return F.size(F.filter(F.slice("words", at + 1, WINDOW), lambda w: ~w.startswith(_SLOT))) >= MIN_PLAIN_WORDS

    rows = F.transform("plain", lambda h, at: F.struct(
        h.alias("window"), at.alias("item_at"), h.alias("plain"),
        F.when(telling(at), F.get("named", at)).alias("named")))
    rows = both.select("item_id", F.size(F.array_distinct("plain")).alias("windows"), F.explode(rows).alias("row"))
    kinds = F.array(F.struct(F.lit(False).alias("openers"), F.col("row.plain").alias("hash")),
                    F.struct(F.lit(True).alias("openers"), F.col("row.named").alias("hash")))
    return rows.select("item_id", "windows", "row.item_at", "row.window", F.explode(kinds).alias("kind")).select(
        "item_id", "windows", "item_at", "window", "kind.*").where("hash IS NOT NULL")


def _filled(hits: Column) -> Column:
    """Matched windows, each with its placeholders as (question value, document value)."""

    def fill(hit):
        def part(plain, named, at):
            return F.when(hit["openers"], F.slice(named, at + 1, WINDOW)).otherwise(F.slice(plain, at + 1, WINDOW))

        mine = part("words", "named_words", hit["shift"] + hit["item_at"])
        theirs = part("item_words", "named_item_words", hit["item_at"])
        both = F.zip_with(mine, theirs, lambda a, b: F.struct(b.alias("asked"), a.alias("found")))
        return F.struct(hit["openers"].alias("openers"), hit["shift"].alias("shift"), hit["window"].alias("window"),
                        F.filter(both, lambda p: p["found"].startswith(_SLOT)).alias("slots"))

    return F.transform(hits, fill)


def _consistent(checked: DataFrame) -> DataFrame:
    """Share and changed slots of each ``row`` by the alignments that fill every question value in one way.

    An alignment is all that matches at one distance between document and
    question, with or without names that open sentences. A copy with words put in or left out has several of them, so the
    windows of all consistent ones add up.
    """
    row = ["row", "doc_id", "item_id", "windows"]
    hits = checked.select(*row, F.explode("filled").alias("hit")).select(*row, "hit.*")
    aligned = hits.groupBy(*row, "openers", "shift").agg(F.collect_set("window").alias("matched"), F.array_distinct(
        F.flatten(F.collect_set("slots"))).alias("slots"))
    asked = F.array_distinct(F.transform("slots", lambda s: s["asked"]))
    same = F.transform(F.filter("slots", lambda s: s["asked"] == s["found"]), lambda s: s["asked"])
    aligned = aligned.where(F.size(asked) == F.size("slots")).select(
        *row, "matched", asked.alias("asked"), same.alias("same"))
    every = {c: F.array_distinct(F.flatten(F.collect_set(c))) for c in ("matched", "asked", "same")}
    return aligned.groupBy(*row).agg(
        (F.size(every["matched"]) / F.col("windows")).alias("share"),
        F.size(F.array_except(every["asked"], every["same"])).alias("changed_slots"))


def _short_phrases(texts: DataFrame) -> DataFrame:
    """Every run of phrases in ``text`` with fewer words than a window: ``template``, its ``hash`` and ``values``."""
    trimmed = F.transform(F.split("text", _PHRASE_END), F.trim)
    parts = texts.withColumn("_parts", F.filter(trimmed, lambda p: p.rlike(r"[\p{L}0-9]"))).drop("text")

    def runs(_, at):
        return F.transform(F.sequence(F.lit(1), F.lit(WINDOW - 1)), lambda n: F.array_join(F.slice("_parts", at + 1, n), " "))

    # A quick look first: longer phrases need not be split into words.
    long = rf"^(?:[^\p{{L}}0-9]*+(?:\p{{L}}++|[0-9]++(?:[.,][0-9]++)*+)){{{2 * WINDOW}}}"
    few = F.filter(F.array_distinct(F.flatten(F.transform("_parts", runs))), lambda p: ~p.rlike(long))
    rows = parts.select(*[c for c in parts.columns if c != "_parts"], F.explode(few).alias("phrase"))

    def words(text, *kinds):
        return F.filter(_words(text, *kinds), lambda w: w != "")

    # As it is, a phrase also matches a copy with other capital letters.
    plain, phrase = words(F.col("phrase")), F.col("phrase")
    kinds = F.array(F.struct(F.lit(True).alias("exact"), plain.alias("template"), plain.alias("values")),
                    F.struct(F.lit(False).alias("exact"), words(_marked(phrase), True).alias("template"),
                             words(_marked(phrase, True), True, True).alias("values")))
    rows = rows.withColumn("kind", F.explode(kinds)).select("*", "kind.*").drop("kind", "phrase")
    return rows.where(F.size("template").between(1, WINDOW - 1)).withColumn("hash", F.xxhash64("template"))


def _short_leaks(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Items with fewer words than a window that are whole phrases of documents; None if there are no such items."""
    whole = F.size(F.filter(_words(_marked(F.col("text"))), lambda w: w != ""))
    asked = _short_phrases(items.where(whole < WINDOW)).withColumn(
        "longest", F.max(F.size("template")).over(Window.partitionBy("item_id", "exact")))
    asked = saved(asked.where(F.size("template") == F.col("longest")).select(
        "item_id", "hash", F.col("template").alias("asked_template"), F.col("values").alias("asked")), "short-questions")
    if asked.isEmpty():
        return None
    found = _short_phrases(docs).join(asked, "hash").where(F.col("template") == F.col("asked_template"))
    pairs = F.array_distinct(F.filter(F.arrays_zip("asked", "values"), lambda p: p["asked"].startswith(_SLOT)))
    found = found.withColumn("slots", pairs).where(
        F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["asked"]))))
    changed = F.size(F.filter("slots", lambda s: s["asked"] != s["values"]))
    plain = F.size(F.filter("template", lambda w: ~w.startswith(_SLOT)))
    found = found.select("doc_id", "item_id", F.lit(1.0).alias("share"), changed.alias("changed_slots"), plain.alias("plain"))
    # With hardly a plain word left, only the question's own values tell it from others.
    return found.where((F.col("plain") >= MIN_PLAIN_WORDS) | (F.col("changed_slots") == 0)).drop("plain")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id``, ``share`` and ``changed_slots``.

    ``share`` is the part of the item's word windows that the document has, at
    least ``min_share``; ``changed_slots`` counts question values that the
    document has only replaced. Copies that fill one question value in several
    ways do not count, but leave other copies in the document as they are. Items under five words must be whole sentences
    or phrases of the document. Null texts and texts without words match nothing.
    Repeated document rows or items count once; a null id is an id of its own.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    short = _short_leaks(docs, items)
    asked = saved(_benchmark_windows(items), "benchmark-windows")
    if asked.count() <= MAX_BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    seen = _both_windows(docs).select("doc_id", F.size("plain").alias("size"), F.concat("plain", "named").alias("hashes"))
    # The outer form keeps Spark from working out all hashes twice, to filter empty arrays first.
    seen = seen.select("doc_id", "size", F.posexplode_outer("hashes").alias("at", "hash"))
    at = F.when(F.col("openers"), F.col("at") - F.col("size")).otherwise(F.col("at"))
    hits = seen.join(asked, "hash").groupBy("doc_id", "item_id").agg(
        F.count_distinct("window").alias("matched"), F.max("windows").alias("windows"),
        F.collect_set(F.struct("openers", (at - F.col("item_at")).alias("shift"), "item_at", "window")).alias("hits"))
    found = saved(hits.where(F.col("matched") / F.col("windows") >= min_share).drop("matched"), "benchmark-hits")
    # Only documents with enough matching windows are read again, with the values of their slots.
    found = found.withColumn("_id", F.coalesce("doc_id", F.lit(-1)))
    wanted = saved(found.select("_id").distinct(), "matching-documents")
    texts = docs.withColumn("_id", F.coalesce("doc_id", F.lit(-1))).drop("doc_id").join(wanted, "_id", "left_semi")
    marked = _marked(F.col("text"), True)
    items = items.select("item_id", _words(marked).alias("item_words"), _words(marked, True, True).alias("named_item_words"))
    checked = found.join(items, "item_id").join(texts, "_id").withColumn("words", _words(marked)).withColumn(
        "named_words", _words(marked, True, True))
    # Saved, as the words would otherwise be worked out anew inside the loop over hits.
    checked = saved(checked.drop("text").withColumn("row", F.monotonically_increasing_id()), "benchmark-candidates")
    copies = _consistent(checked.withColumn("filled", _filled(F.col("hits"))))
    leaks = copies.where(F.col("share") >= min_share).select("doc_id", "item_id", "share", "changed_slots")
    return (leaks if short is None else leaks.unionByName(short)).groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.min("changed_slots").alias("changed_slots"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table that texts of the ``documents`` table contain."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
