"""Group spelling variants: words one edit apart, each led to its most frequent neighbour.

All words one inserted, deleted or replaced letter away from a word are found with a
bit-sliced position index. For each position and letter it has a bitset over the
vocabulary: the words with that letter there. A word is read letter by letter against
all indexed words at once. One bitset tracks the words that agree so far, three more
those with one error so far: a replaced letter, a letter too many or one too few, the
latter two read against the neighbouring position. Each step is a few operations on
whole bitsets.

The vocabulary is dealt into buckets of bounded size, so the work grows with its length and
not its square. Of two words one edit apart, the error lies in the first or in the last
half, and the other half is the same. So words meet in buckets named by their halves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import saved

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
# A word leads to a neighbour that is at least so many times as frequent.
MIN_RATIO = 5
# About so many words share a bucket; a half that more words have is split over several.
BUCKET_WORDS = 8_000
TASK_BUCKETS = 8
# A task hands on its counts whenever it holds so many distinct words.
HELD_WORDS = 500_000


def lower_ascii(text: str) -> str:
    """Lower-case the letters A to Z and no others."""
    return text.encode("utf-8", "replace").lower().decode("utf-8")


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences. Null texts have no words."""
    runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(runs.findall(lower_ascii(text.as_py() or "")))
                if len(counts) >= HELD_WORDS:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    counted = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """Bitsets over a list of words, one per position and letter and one per length."""

    def __init__(self, words: list[str]):
        # Longest words take the lowest bits, so that bitsets of late positions are short.
        self.words = sorted(words, key=len, reverse=True)
        self.at: list[dict[str, int]] = [{} for _ in range(len(self.words[0]) + 2 if words else 2)]
        self.of_length: dict[int, int] = {}
        members: dict[tuple[int, str], list[int]] = {}
        for k, word in enumerate(self.words):
            self.of_length[len(word)] = self.of_length.get(len(word), 0) | 1 << k
            for place in enumerate(word):
                members.setdefault(place, []).append(k)
        for (position, letter), ks in members.items():
            bits = bytearray(ks[-1] // 8 + 1)
            for k in ks:
                bits[k >> 3] |= 1 << (k & 7)
            self.at[position][letter] = int.from_bytes(bits, "little")

    def near(self, word: str) -> Iterator[str]:
        """Indexed words that differ from ``word`` by exactly one inserted, deleted or replaced letter."""
        exact, replaced, fewer, more = (1 << len(self.words)) - 1, 0, 0, 0
        behind: dict[str, int] = {}
        for k, letter in enumerate(word):
            here, ahead = (self.at[p] if p < len(self.at) else {} for p in (k, k + 1))
            same = here.get(letter, 0)
            kept = exact & same
            replaced = replaced & same | exact ^ kept
            more = (more | exact) & ahead.get(letter, 0)  # the indexed word has one letter more
            fewer = fewer & behind.get(letter, 0) | exact  # the indexed word has one letter fewer
            exact, behind = kept, here
            if not (exact | replaced | more | fewer):
                return
        size = len(word)
        found = (replaced & self.of_length.get(size, 0) | (more | exact) & self.of_length.get(size + 1, 0)
                 | fewer & self.of_length.get(size - 1, 0))
        while found:
            lowest = found & -found
            yield self.words[lowest.bit_length() - 1]
            found ^= lowest


def _halves(words: DataFrame) -> DataFrame:
    """Each word with both of its halves, cut as for a partner of its own length or longer, and of one letter less."""
    size = F.length("word")
    halves = F.array(*[F.struct(shorter.alias("shorter"), F.lit(first).alias("first"),
                                (F.substring("word", F.lit(1), F.floor(shorter / 2).cast("int")) if first else
                                 F.expr(f"right(word, length(word) - {less} - int(floor((length(word) - {less}) / 2)))"))
                                .alias("letters"))
                       for less, shorter in ((0, size), (1, size - 1)) for first in (True, False)])
    return words.select("word", "n", F.explode(halves).alias("half"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every pair of ``words(word, n)`` one edit apart, in both directions."""
    halves = _halves(words)
    sizes = halves.groupBy("half").agg(F.count(F.lit(1)).alias("size"))
    buckets = (sizes.agg(F.sum("size")).first()[0] or 0) // BUCKET_WORDS + 1
    # Only halves that fill a bucket by themselves: at most as many as there are buckets.
    large = sizes.where(F.col("size") > BUCKET_WORDS).select("half", F.ceil(F.col("size") / BUCKET_WORDS).alias("splits"))
    dealt = halves.join(large, "half", "left").withColumn("splits", F.coalesce("splits", F.lit(1)))
    # A word is indexed in one split of its half and looked up in all.
    dealt = (dealt.withColumn("own", F.pmod(F.xxhash64("word"), "splits"))
             .withColumn("split", F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)))
             .select(F.pmod(F.xxhash64("half", "split"), F.lit(buckets)).alias("bucket"), "word", "n",
                     (F.col("own") == F.col("split")).alias("indexed")))

    def compare(bucket: pa.Table) -> pa.Table:
        rows = list(zip(*(bucket.column(c).to_pylist() for c in ("word", "n", "indexed"))))
        counts = {word: n for word, n, _ in rows}
        index = PositionIndex(list({word for word, _, indexed in rows if indexed}))
        pairs = [(word, near) for word in counts for near in index.near(word)]
        return pa.table([pa.array([a for a, _ in pairs], pa.string()), pa.array([b for _, b in pairs], pa.string()),
                         pa.array([counts[b] for _, b in pairs], pa.int64())], ["word", "near", "near_n"])

    # The rows are few and the work on each is long, so the number of tasks follows the buckets and not the bytes.
    dealt = dealt.repartition(buckets // TASK_BUCKETS + 1, "bucket")
    return dealt.groupBy("bucket").applyInArrow(compare, "word string, near string, near_n long").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the last word reached from ``word`` over ``forms(word, form)``.

    Every round doubles the steps taken. A form is several times as frequent as
    its word, so chains are short and never closed.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        after = saved(roots.join(further, "root", "left").select("word", "root", "further"), "spelling-roots")
        if after.where("further is not null").isEmpty():
            return after.select("word", "root")
        roots = after.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(words: DataFrame, min_ratio: int = MIN_RATIO) -> DataFrame:
    """The form that each of ``words(word, n)`` is a variant of, and the root where its forms end.

    A word's form is its near word of largest ``n`` (of several, the first in
    code-point order), if that is at least ``min_ratio`` times as frequent.
    ``words`` must hold each word once; saved tables are read without recounting.
    """
    words = saved(words.select("word", "n"), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= min_ratio * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = _follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
