"""Document fingerprints from spot signatures.

A spot is a very common word (the anchor) with the next two content words
behind it. Spots fall mostly into running prose and hardly into menus or lists,
so their set tells what a text says. The fingerprint lists the set, and two
fingerprints are compared by their Jaccard similarity, as long as the sizes of
the sets allow a similarity worth working out.

To find all similar texts of a corpus, distinct sets are dealt out by their size,
so that each meets only sets of about its own size, and there by their rarest
spots: two similar sets always share one of those.
"""

from __future__ import annotations

import base64
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import label_components
from strata.llm.tables import join_groups, read_table, saved

CHAIN = 2
# Texts whose spots are alike to this degree belong together.
MIN_LIKENESS = 0.5
# Common words of English, German, French and Spanish; all of them are anchors and none is a content word.
COMMON_WORDS = frozenset("""
    the a an and of to in is are was were be been it that this for with on as at by from or not have has he she they
    der die das und ein eine einen den dem des zu im ist sind war von mit auf für als an nicht sich auch es er sie
    le la les un une et de du des est sont dans pour par sur au aux que qui avec ce il elle en ne pas
    el los las una y del al es son en por con para se su lo no como más o
""".split())
_WORD = re.compile(r"[^\W\d_]+")


def spots(text: str, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the text's spots.

    A text with words but without a full spot has one made of all its words;
    without words, of all its characters. Only an empty text has none.
    """
    content, anchors = [], []
    for word in _WORD.findall(text.lower()):
        if word in COMMON_WORDS:
            anchors.append((word, len(content)))
        else:
            content.append(word)
    end = len(content) - chain
    found = {f"{word} {' '.join(content[at:at + chain])}" for word, at in anchors if at <= end}
    if not found and text:
        found = {" ".join(_WORD.findall(text.lower())) or text}
    hashes = np.fromiter((xxhash.xxh32_intdigest(s.encode("utf-8", "replace")) for s in found), np.uint32, len(found))
    return np.unique(hashes)


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two sets of spots; 0 if their sizes alone keep it below ``at_least``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < at_least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (small + large - shared)


def encode(found: np.ndarray) -> str:
    """A fingerprint as text: the hashes in order, in base64."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def _spot_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``spots`` of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spots(t.as_py() or "").astype(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "spots"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, spots array<long>")


def _candidates(sets: DataFrame, at_least: float) -> DataFrame:
    """Pairs ``(id, other)`` of sets whose sizes and rarest spots allow a likeness of ``at_least``."""
    each = sets.select("set", F.size("spots").alias("size"), F.explode("spots").alias("spot"))
    counts = each.groupBy("spot").agg(F.count("*").alias("sets"))
    rare_first = join_groups(each, counts, "spot", "sets", "set").groupBy("set", "size").agg(
        F.array_sort(F.collect_list(F.struct("sets", "spot"))).alias("spots"))
    # Of n spots a similar set shares at least n * at_least, so one of these. The small term is for rounding.
    prefix = F.col("size") - F.ceil(F.col("size") * at_least - 1e-9) + 1
    # Sizes of one range and the next differ by the allowed factor at least.
    sizes = F.col("size") if at_least == 1 else F.floor(F.log("size") / -math.log(at_least) + 1e-9)
    rows = rare_first.select("set", "size", sizes.cast("long").alias("range"),
                             F.explode(F.slice("spots", 1, prefix.cast("int"))).alias("rare"))
    rows = saved(rows.where("rare.sets > 1").select("set", "size", "range", "rare.spot"), "rare-spots")
    small = rows.select(F.col("set").alias("id"), F.col("size").alias("small"), "spot",
                        F.explode(F.array("range", F.col("range") + 1)).alias("range"))
    large = rows.withColumnRenamed("set", "other")
    fits = (F.col("small") >= F.col("size") * at_least - 1e-9) & (
        (F.col("small") < F.col("size")) | (F.col("small") == F.col("size")) & (F.col("id") < F.col("other")))
    return small.join(large, ["spot", "range"]).where(fits).select("id", "other").distinct()


def find_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 at_least: float = MIN_LIKENESS) -> DataFrame:
    """``doc_id`` and ``representative_id`` of every document, for similar texts anywhere in ``docs``.

    Texts are linked if their spots have a likeness of ``at_least`` (above 0, at
    most 1). The representative is the document with the smallest id that links
    lead to. Null and empty texts belong together. Repeated rows come back
    repeated; a null id represents only groups without any other.
    """
    if not 0 < at_least <= 1:
        raise ValueError("at_least must be above 0 and at most 1")
    found = saved(_spot_sets(docs, id_col, text_col), "spots")
    sets = found.groupBy("spots").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    sets = saved(sets.withColumn("set", F.monotonically_increasing_id()), "spot-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("mine"), batch.column("theirs"))
            near = [likeness(a.values.to_numpy(), b.values.to_numpy(), at_least) >= at_least for a, b in pairs]
            yield batch.select(["id", "other"]).filter(pa.array(near, pa.bool_()))

    pairs = _candidates(sets, at_least).join(sets.select(F.col("set").alias("id"), F.col("spots").alias("mine")), "id")
    pairs = pairs.join(sets.select(F.col("set").alias("other"), F.col("spots").alias("theirs")), "other")
    labels = label_components(pairs.select("id", "other", "mine", "theirs").mapInArrow(compare, "id long, other long"))
    sets = saved(sets.join(labels.withColumnRenamed("id", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set")), "spot-components")
    first = sets.groupBy("component").agg(F.min("first").alias("representative_id"))
    groups = sets.join(first, "component").select("spots", "copies", "representative_id")
    return join_groups(found, groups, "spots", "copies", "doc_id").select("doc_id", "representative_id")


def in_id_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal documents into ranges of ids, each followed by the first document of the range below.

    Ranges are cut from the ids alone, and texts are shuffled once. In the
    resulting rows ``(part, borrowed, id, text)``, sorted by part, borrowed and
    falling id, each document's successor is the row behind it. The lowest
    range borrows the document with the largest id.
    """
    spark = docs.sparkSession
    count = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)).alias("id")
    share = [k / count for k in range(1, count)]
    cuts = sorted(set(docs.select(ids).agg(F.percentile_approx("id", share, 10 * count)).first()[0] or []))
    part = F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c <= F.col("id")))
    # One row per range: its largest id, and the range above, whose last document it follows.
    tops = docs.select(ids).withColumn("part", part).groupBy("part").agg(F.max("id").alias("top")).collect()
    tops = sorted((r.part, r.top) for r in tops)
    above = {top: tops[(k + 1) % len(tops)][0] for k, (_, top) in enumerate(tops)}
    lent = spark.createDataFrame(list(above.items()), "id long, above int")
    rows = docs.select(ids, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("part", part).join(F.broadcast(lent), "id", "left")
    places = F.array(F.struct("part", F.lit(False).alias("borrowed")),
                     F.struct(F.col("above").alias("part"), F.lit(True).alias("borrowed")))
    return rows.select(F.explode(F.filter(places, lambda p: p["part"].isNotNull())).alias("place"), "id", "text").select(
        "place.*", "id", "text")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited one, and compare them.

    The edited text has its last third replaced by as much of the beginning of
    the next document, in falling order of ids; the last document is followed
    by the first. Columns: ``doc_id``, ``n_chars``, ``edited``, ``fingerprint``,
    ``edited_fingerprint``, and ``near_edited`` and ``near_next``, the likeness
    to the edited and to the next text. Null texts count as empty, and two
    empty texts are alike. Rows that share an id follow each other by text; a
    null id comes last. A single document is its own successor.
    """
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare(here: tuple, after: tuple) -> tuple:
        doc_id, text, mine = here
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[1][:cut]
        changed = mine if edited == text else spots(edited)
        return (None if doc_id == -1 << 63 else doc_id, len(text), edited, encode(mine), encode(changed),
                likeness(mine, changed), likeness(mine, after[2]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part, out, size = None, None, [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                now, borrowed, doc_id, text = (batch.column(c)[k].as_py() for c in range(4))
                if now != part:
                    before, part = None, now
                row = (doc_id, text, spots(text))
                if before:
                    out.append(compare(before, row))
                    size += len(text)
                before = None if borrowed else row
                if size > 4_000_000 or len(out) >= 2_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    rows = in_id_order(docs, id_col, text_col).repartition("part")
    return rows.sortWithinPartitions("part", "borrowed", F.desc("id"), "text").mapInArrow(
        run, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def edited_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints and likeness of all texts in the ``documents`` table, with a digest of each edited text."""
    found = compare_with_edits(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")
