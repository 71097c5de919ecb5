"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength that is linear in a few
measures of its text. It learns from pairs of one good and one bad document:
the logistic loss on the difference of their measures makes the good one the
likely winner. Every labelled document is in some pairs; tasks add up the loss
over theirs. Strengths are then compared with a quantile of all labelled ones, which becomes score 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import held_out, read_table, saved

# Labelled documents meet in groups of about so many, with so many of the rarer kind in each.
GROUP_ROWS = 5_000
OPPONENTS = 200
# Each has at least so many pairs, and more if all would have fewer pairs than this together.
MEETINGS = 4
LEAST_PAIRS = 60_000
RIDGE = 1 / 60_000
QUANTILE_ACCURACY = 100_000
MEASURES = ("length", "upper", "digits", "marks", "bars", "stops", "symbols", "spaces", "lines", "word_length",
            "distinct_words", "repeated_lines", "packed_size", "longest_word")
_GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "marks": b"!?", "bars": b"|",
           "stops": b".,;:", "symbols": b"#$%&*+<=>@[]^_{}~\\/", "spaces": b" \t"}
_WEIGHTS = np.zeros((256, len(_GROUPS)))
for _k, _chars in enumerate(_GROUPS.values()):
    _WEIGHTS[list(_chars), _k] = 1


def measure(text: str) -> list[float]:
    """The ``MEASURES`` of one whole text, each roughly between 0 and 2."""
    data = text.encode("utf-8", "replace")
    size = len(data)
    if not size:
        return [0.0] * len(MEASURES)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _WEIGHTS / size
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    packed = len(zlib.compress(data, 1)) / size
    return [np.log1p(size) / 10, *np.sqrt(shares).tolist(), np.sqrt(len(lines) / n), size / n / 10,
            len(set(words)) / n ** 0.9, 1 - len(set(lines)) / len(lines), packed,
            np.log1p(max(map(len, words), default=0)) / 5]


def measure_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``measures`` of every document; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "measures"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id {kind}, measures array<double>")


@dataclass
class Ranking:
    """Strength = weights . (measures and their squares) - threshold."""

    weights: np.ndarray
    threshold: float

    def strength(self, measures: str = "measures"):
        """Column expression of the strength."""
        linear, square = np.split(self.weights, 2)
        terms = [F.col(measures)[k] * (float(a) + float(b) * F.col(measures)[k])
                 for k, (a, b) in enumerate(zip(linear, square))]
        return sum(terms, F.lit(-float(self.threshold)))

    def score(self, measures: str = "measures"):
        """Column expression of the score between 0 and 1."""
        strength = self.strength(measures)
        return 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), strength))))


def meeting_groups(known: DataFrame, good: int, bad: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Deal all labelled rows into groups where good ones meet bad ones.

    ``known`` has ``measures`` and ``good``, and so many rows of each kind. A group is one
    row with ``good`` and ``bad``, lists of measures. Each row of the commoner kind is in
    one group. The rarer kind is copied, so that some ``OPPONENTS`` of it, or all, are in every group.
    """
    groups = max(1, -(-max(good, bad) // group_rows))
    copies = min(groups, -(-groups * OPPONENTS // min(good, bad)))
    places = F.when(F.col("good") == (good < bad), F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0)))
    home = F.xxhash64("doc_id", "measures")
    dealt = known.select("good", "measures", F.explode(places).alias("copy"), home.alias("home"))
    group = F.pmod(F.col("home") + F.col("copy") * (groups // copies), F.lit(groups))
    return dealt.groupBy(group.alias("group")).agg(
        F.collect_list(F.when(F.col("good"), F.col("measures"))).alias("good"),
        F.collect_list(F.when(~F.col("good"), F.col("measures"))).alias("bad")).select("good", "bad")


def newton_sums(groups: DataFrame, weights: np.ndarray, meetings: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean slope and curvature of the logistic loss over all pairs; every row has at least ``meetings`` pairs."""
    size = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, slope, curve = 0, np.zeros(size), np.zeros((size, size))
        for batch in batches:
            for lists in zip(*batch.columns):
                good, bad = (kind.values.flatten().to_numpy().reshape(-1, size // 2) for kind in lists)
                if not len(good) or not len(bad):
                    continue
                good, bad = (np.hstack([x, x ** 2]) for x in (good, bad))
                every = np.arange(max(len(good), len(bad)))
                for k in range(meetings):
                    gap = good[(every + k * (len(good) < len(bad))) % len(good)] - bad[
                        (every + k * (len(good) >= len(bad))) % len(bad)]
                    win = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
                    slope += gap.T @ (1 - win)
                    curve += (gap * (win * (1 - win))[:, None]).T @ gap
                    pairs += len(gap)
        yield pa.RecordBatch.from_arrays([pa.array([float(pairs)]), pa.array([slope.tolist()]), pa.array([curve.ravel().tolist()])],
                                         ["pairs", "slope", "curve"])

    parts = groups.mapInArrow(run, "pairs double, slope array<double>, curve array<double>").collect()
    pairs = max(sum(r.pairs for r in parts), 1.0)
    return (np.sum([r.slope for r in parts], axis=0) / pairs,
            np.sum([r.curve for r in parts], axis=0).reshape(size, size) / pairs)


def fit_ranking(known: DataFrame, ridge: float = RIDGE) -> Ranking:
    """Fit on pairs of a good and a bad row, in which every row of ``known`` takes part.

    ``known`` has ``doc_id``, ``measures`` and ``good``. Weights are equal if one kind is missing.
    """
    good, bad = known.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    weights = np.zeros(2 * len(MEASURES))
    if not good or not bad:
        return Ranking(weights, -1.0 if good else 1.0 if bad else 0.0)
    groups = saved(meeting_groups(known, good, bad), "meetings")
    meetings = max(MEETINGS, min(GROUP_ROWS, -(-LEAST_PAIRS // max(good, bad))))
    for _ in range(25):  # Newton steps on the logistic loss
        slope, curve = newton_sums(groups, weights, meetings)
        step = np.linalg.solve(curve + ridge * np.eye(len(weights)), slope - ridge * weights)
        weights += step
        if abs(step).max() < 1e-4:
            break
    # Half-way between the two strengths that part as many rows as are bad from the rest.
    ends = [(bad - 0.5) / (good + bad), (bad + 0.5) / (good + bad)]
    found = known.agg(F.percentile_approx(Ranking(weights, 0.0).strength(), ends, QUANTILE_ACCURACY)).first()[0]
    return Ranking(weights, sum(found) / 2)


def rank_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Learns from ``labels.quality`` of documents that are not held out. Null
    texts are scored as empty ones. Without labels every score is 0.5; with
    labels of one kind only, all documents lean to that kind.
    """
    measured = saved(measure_documents(docs), "measures")
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    known = measured.join(known.distinct(), "doc_id").select("doc_id", "measures", (F.col("quality") > 0.5).alias("good"))
    ranking = fit_ranking(saved(known, "labelled"))
    scored = measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), ranking.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every text in the ``documents`` table."""
    return rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
