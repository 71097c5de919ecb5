"""Audit of heuristic document filters: what each removes, in every order they could run in.

Five filters judge a text: (A) too few words, (B) too few distinct words, (C) too
many capitals, (D) symbols of markup or code, (E) the same text under a smaller id.

A, B, C and D are seen in the text alone. E is a self-join that only asks whether a
partner exists: a left-semi join on a hash, the exact text and a smaller id. The right
side has one row per distinct text with its smallest id, combined before the shuffle,
so a text in a third of all documents meets one partner, not all others. Such frequent
texts are also split over many tasks. The ids marked E are then united with the failures
of the other filters.

What a filter removes depends on those before it, but only through the combination of
filters that a document fails. So documents are counted per combination (at most 32 for
each source), and all 120 orders are read off these counts.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table

FILTERS = "ABCDE"
ORDERS = factorial(len(FILTERS))
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
# A text is frequent when it is more than one document in so many.
FREQUENT = 1_000
_SPACE = r"[\x20\x09-\x0D]+"


def with_text_failures(rows: DataFrame) -> DataFrame:
    """Add ``failed``: the bits of the filters that ``text`` fails by itself, 1 for A, 2 for B, 4 for C and 8 for D."""
    words = rows.withColumn("words", F.array_remove(F.split("text", _SPACE), ""))
    return words.withColumn("failed", (
        F.when(F.size("words") < MIN_WORDS, 1).otherwise(0)
        + F.when(100 * F.size(F.array_distinct("words")).cast("long") < MIN_DISTINCT_PERCENT * F.size("words").cast("long"),
                 2).otherwise(0)
        + F.when(100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > MAX_CAPITALS_PERCENT
                 * F.length("text").cast("long"), 4).otherwise(0)
        + F.when(F.col("text").rlike(SYMBOLS), 8).otherwise(0))).drop("words")


def _split_frequent(rows: DataFrame) -> DataFrame:
    """Add ``smallest`` (id) and ``splits`` for texts that more than one row in ``FREQUENT`` has, else null.

    There are at most ``FREQUENT`` such texts, so the list is broadcast. It names them by 128 bits.
    """
    rows = rows.withColumn("check", F.xxhash64(F.lit(1), "text"))
    share = max(rows.count() // FREQUENT, 1)
    frequent = (rows.groupBy("hash", "check").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("smallest"))
                .where(F.col("copies") > share)
                .select("hash", "check", "smallest", F.ceil(F.col("copies") / share).alias("splits")))
    return rows.join(F.broadcast(frequent), ["hash", "check"], "left")


def failing_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    part_col: str = "source") -> DataFrame:
    """``id``, ``part``, text ``hash``, ``failed`` (bits, 16 for E) and ``n`` (rows) for every document.

    A null text counts as empty, a null part as an empty string. A row without an
    id is never a repeat, nor does it make others one. Rows alike in id, text and
    part come as one row with ``n`` above one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    alone = with_text_failures(rows).select("id", "part", "hash", "failed", F.lit(1).alias("n"))
    split = _split_frequent(rows.where(F.col("id").isNotNull()))
    # Of a frequent text only the row with the smallest id can be a partner; each of its splits gets a copy.
    partners = split.where("splits is null or id = smallest").withColumn(
        "split", F.explode(F.when(F.col("splits").isNull(), F.array(F.lit(0).cast("long")))
                           .otherwise(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1))))
    first = partners.groupBy("hash", "split", "text").agg(F.min("id").alias("first")).select(
        F.col("hash").alias("first_hash"), F.col("split").alias("first_split"), F.col("text").alias("first_text"), "first")
    own = F.coalesce(F.pmod(F.xxhash64("id"), "splits"), F.lit(0).cast("long"))
    repeats = split.withColumn("split", own).join(
        first, (F.col("hash") == F.col("first_hash")) & (F.col("split") == F.col("first_split"))
        & (F.col("text") == F.col("first_text")) & (F.col("first") < F.col("id")), "left_semi")
    marked = repeats.select("id", "part", "hash", F.lit(16).alias("failed"), F.lit(0).alias("n"))
    return (alone.union(marked).groupBy("id", "part", "hash")
            .agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n")))


def _every_step(parts: DataFrame) -> DataFrame:
    """Repeat each part for every step of every order, with the filter's bit and those of the filters before it."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = parts.withColumn("filter_order", F.explode(F.lit(orders))).withColumn("step", F.explode(F.lit([1, 2, 3, 4, 5])))
    place = {letter: F.instr("filter_order", letter) for letter in FILTERS}
    bits = {letter: 1 << k for k, letter in enumerate(FILTERS)}
    return steps.withColumns({
        "bit": sum(F.when(place[x] == F.col("step"), bits[x]).otherwise(0) for x in FILTERS),
        "before": sum(F.when(place[x] < F.col("step"), bits[x]).otherwise(0) for x in FILTERS)})


def _total(value: str, condition: Callable[[Column], Column]) -> Column:
    """Sum of a field over those combinations in ``counts`` for which ``condition`` holds."""
    return F.aggregate(F.filter("counts", condition), F.lit(0).cast("long"), lambda total, c: total + c[value])


def audit_orders(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each filter order does to each part.

    ``failures`` comes from :func:`failing_filters`; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic`` (a document is good or toxic if any of its labels
    says so). Returns one row per part, order and step, with zeros where nothing
    happens; an empty table of documents has no parts.
    """
    known = (labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id")
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                  F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
                  F.lit(0).cast("long").alias("known_salt")))
    # Rows without an id match no label; their hash spreads them over the tasks.
    salted = failures.withColumn("salt", F.when(F.col("id").isNull(), F.col("hash")).otherwise(0))
    labelled = salted.join(known, (F.col("id") == F.col("doc_id")) & (F.col("salt") == F.col("known_salt")), "left")
    combined = labelled.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(x), F.col("n")).otherwise(0)).alias(x) for x in ("good", "toxic")])
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    share = F.when(F.col("failed") > 0, F.col("n") * (F.lit(ORDERS) / F.bit_count("failed")).cast("long")).otherwise(0)
    parts = combined.withColumn("share", share).groupBy("part").agg(
        F.collect_list(F.struct("failed", "n", "good", "toxic", "share")).alias("counts"))

    def fails(c: Column) -> Column:
        return c.failed.bitwiseAND(F.col("bit")) != 0

    def reaches(c: Column) -> Column:
        return c.failed.bitwiseAND(F.col("before")) == 0

    def removed(c: Column) -> Column:
        return reaches(c) & fails(c)

    return _every_step(parts).select(
        "part", "filter_order", "step",
        _total("n", lambda c: reaches(c) & ~fails(c)).alias("kept"), _total("n", removed).alias("removed"),
        _total("n", lambda c: fails(c) & ~reaches(c)).alias("redundant"),
        _total("n", lambda c: c.failed == F.col("bit")).alias("unique_fails"),
        _total("good", removed).alias("good_lost"), _total("toxic", removed).alias("toxic_lost"),
        _total("share", fails).alias("shapley"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from the ``documents`` table, per source and for each order they could run in."""
    return audit_orders(failing_filters(read_table(spark, sf_dir, "documents")), read_table(spark, sf_dir, "labels"))
