"""Find credentials in documents and tell live ones from copied examples.

Patterns find candidates of three kinds in every text. How often a candidate
occurs says little, but who has it says a lot: a key that many owners hold is
an example that was copied around, while one that stays with a single owner
looks live. So candidates are counted by their hash over distinct repositories
and owners of the whole corpus. A value that looks live is then also marked
where it stands alone, without the name that gave it away elsewhere. Values are
compared without the punctuation behind them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import join_groups, read_table, saved
from strata.operators.joins import is_small

KINDS = ("assign", "access", "hex", "bare")
# A value that so many owners hold is taken for a copied example.
EXAMPLE_OWNERS = 3
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_BARE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
_PART = re.compile(r"[^=/]+")
MIN_LENGTH = 8
# What follows a = or / up to the end of a run is looked up as one value up to this length, or after the first of them.
MAX_TAIL = 1_000
# Named values set one of so many bits each by the start of their hash, so that few other words become candidates.
FILTER_DIGITS = 6
CANDIDATES = "array<struct<kind:string,start:long,end:long,secret_start:long,value:string>>"


def _value_end(text: str, start: int, end: int) -> int:
    """Where a value ends without the punctuation behind it; short values keep theirs."""
    trimmed = start + len(text[start:end].rstrip("+/_.=-"))
    return trimmed if trimmed - start >= MIN_LENGTH else end


def _digest(value: str) -> str:
    return hashlib.sha256(value.encode("utf-8", "replace")).hexdigest()


def _stand_alone(text: str) -> set[tuple[int, int]]:
    """Places of all runs that may be a value, of their parts between = and /, and of what follows these."""
    found = set()
    for run in _BARE.finditer(text):
        begin, end = run.span()
        found.add((begin, _value_end(text, begin, end)))
        if "=" not in run[0] and "/" not in run[0]:
            continue
        for k, part in enumerate(_PART.finditer(run[0])):
            start = begin + part.start()
            ends = {begin + part.end()} | ({end} if k < 2 or end - start <= MAX_TAIL else set())
            found.update((start, _value_end(text, start, e)) for e in ends if e - start >= MIN_LENGTH)
    return found


def find_candidates(text: str, named: np.ndarray | None = None) -> list[tuple[str, int, int, int, str]]:
    """``(kind, start, end, start of the value, value hash)`` of all candidates, by start and kind.

    Positions count code points. An ``assign`` span starts at the name of the
    setting, the others at their value. ``bare`` values are only suspicious if
    another document names them, so they are looked for only with ``named``, the
    filter of named values.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", m.start(), m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_LENGTH]
    found += [("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    spans = [(*s, _digest(text[s[3]:_value_end(text, s[3], s[2])])) for s in found]
    if named is not None and named.any():
        known = {(start, _value_end(text, start, end)) for _, _, end, start in found}
        for start, end in _stand_alone(text) - known:
            value = _digest(text[start:end])
            place = int(value[:FILTER_DIGITS], 16)
            if named[place >> 3] >> (place & 7) & 1:
                spans.append(("bare", start, end, start, value))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def named_values(docs: DataFrame, text_col: str) -> np.ndarray:
    """Filter of all values that some text names: a bit for each start of a hash, 2 MB in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = {int(s[4][:FILTER_DIGITS], 16) for t in batch.column(0) for s in find_candidates(t.as_py() or "")}
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64())], ["place"])

    places = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "place long")
    number = F.col("place") + 1  # bits are numbered from 1
    bits = places.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    out = np.zeros(16 ** FILTER_DIGITS // 8, np.uint8)
    for r in bits.collect():
        part = np.frombuffer(r.bits, np.uint8)
        out[(r.bucket - 1) * len(part):r.bucket * len(part)] = part
    return out


def scan_candidates(docs: DataFrame, id_col: str, owner_col: str, text_col: str) -> DataFrame:
    """Candidates of every whole text beside its id and owner; null texts have none."""
    named = docs.sparkSession.sparkContext.broadcast(named_values(docs, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("secret_start", pa.int64()), ("value", pa.string())]))
        names = ("kind", "start", "end", "secret_start", "value")
        for batch in batches:
            rows = [[dict(zip(names, s)) for s in find_candidates(t.as_py() or "", named.value)]
                    for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, kind)],
                                             ["doc_id", "owner", "candidates"])

    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(owner_col).cast("string").alias("owner"),
                       F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, f"doc_id {ids}, owner string, candidates {CANDIDATES}")


def count_owners(candidates: DataFrame) -> DataFrame:
    """Per value: distinct repositories and owners, all occurrences, and whether any text names it.

    ``candidates`` has columns value, repository, owner and kind. Counting by
    repository first lets every task shrink a much-copied value to one row.
    """
    per_repository = candidates.groupBy("value", "owner", "repository").agg(
        F.count("*").alias("spans"), F.max(F.col("kind") != "bare").alias("named"))
    per_owner = per_repository.groupBy("value", "owner").agg(
        F.count("*").alias("repositories"), F.sum("spans").alias("spans"), F.max("named").alias("named"))
    return per_owner.groupBy("value").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners"), F.sum("spans").alias("spans"),
        F.max("named").alias("named"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", owner_col: str = "source", text_col: str = "text",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets of every document: ``doc_id`` and ``secrets``, an array of spans by start and kind.

    Each document counts as a repository of its owner. A span has kind, start,
    end, start of its value, the value's hash, in how many ``repositories`` and
    with how many ``owners`` it was found, and ``live`` (fewer than
    ``example_owners`` owners). Named kinds (assign, access, hex) are always
    listed; a ``bare`` span only if its value is live and named elsewhere.
    Null and empty texts have an empty array. Rows that share an id are kept
    apart. A null owner counts as one owner.
    """
    scanned = saved(scan_candidates(docs, id_col, owner_col, text_col)
                    .withColumn("row", F.monotonically_increasing_id()), "candidates")
    spans = scanned.select("row", F.col("doc_id").alias("repository"), "owner", F.explode("candidates").alias("span"))
    spans = spans.select("row", "repository", "owner", "span.*")
    values = saved(count_owners(spans).where("named"), "owners").drop("named")
    judged = join_groups(spans.drop("repository", "owner"), values, "value", "spans", "row").withColumn(
        "live", F.coalesce(F.col("owners") < example_owners, F.lit(False)))
    judged = judged.where((F.col("kind") != "bare") | F.col("live")).withColumn(
        "order", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")))
    fields = ("start", "order", "end", "kind", "secret_start", "value", "repositories", "owners", "live")
    per_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("secrets"))
    none = F.array().cast(per_row.schema["secrets"].dataType)
    return scanned.join(per_row, "row", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))


def redact(docs: DataFrame, found: DataFrame, mask: str = "[secret]", id_col: str = "doc_id") -> DataFrame:
    """Replace live values in ``docs`` by ``mask`` and correct ``n_chars``; other rows stay as they are.

    ``id_col`` has the ids that ``found`` was made with. Only rows with an id of their own are masked reliably.
    """
    live = found.select(F.col("doc_id").alias(id_col), F.filter("secrets", lambda s: s["live"]).alias("_live"))
    live = live.where(F.size("_live") > 0).dropDuplicates([id_col])
    # Walk the spans by start; of overlapping ones only what the earlier left is cut.
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def cut(done, span):
        begin = F.greatest(span["secret_start"], done["at"])
        piece = F.concat(done["text"], F.col("text").substr(done["at"].cast("int") + 1,
                                                            (begin - done["at"]).cast("int")), F.lit(mask))
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(piece.alias("text"), span["end"].alias("at")))

    cleaned = F.aggregate("_live", start, cut,
                          lambda d: F.concat(d["text"], F.col("text").substr(d["at"].cast("int") + 1, F.length("text"))))
    columns = docs.columns
    out = docs.join(F.broadcast(live) if is_small(live) else live, id_col, "left").withColumn(
        "text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(cleaned))
    return out.withColumn("n_chars", F.when(F.col("_live").isNull(), F.col("n_chars"))
                          .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType))).select(*columns)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every text in the ``documents`` table, as counts and joined spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] != "bare")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))
