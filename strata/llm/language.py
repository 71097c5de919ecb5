"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over a sample of labelled text.
It finds, from any place in a new text, the longest run that also occurs in
the sample. Cutting the text greedily into such runs (phrases) needs few, long
phrases in the text's own language and many short ones in others. The
language with the fewest phrases per byte wins.

The automaton works on UTF-8 bytes of lower-case letters, so no alphabet has to
be known. It is stored as one table of moves in which a failed match already
leads on to the next phrase; a parse is then one table lookup per byte, done
for many stretches of text side by side. Phrases end at every ``BLOCK`` bytes,
for all languages alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.tables import among_smallest, held_out, read_table

# Sample for each language: so many documents, and so many bytes of them in all.
SAMPLE_DOCS = 60
SAMPLE_BYTES = 18_000
# Where long texts are too few, short ones fill the sample, one for so many of its bytes at most. That keeps the draw
# under 1,000 rows, up to which Spark drops other rows before it shuffles them.
SHORT_BYTES = 20
BLOCK = 1_024
UNDETERMINED = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")
_LINE_ENDS = bytes.maketrans(b"\t\n\r", b"   ")
_MARKS = bytes(c for c in range(128) if not chr(c).isalpha() and chr(c) not in " \t\n\r")


def has_letter(text: str | None) -> bool:
    """Whether a text holds any letter; fractions and raised or circled digits are none."""
    return any(m.group().isalpha() for m in _WORD_CHARACTER.finditer(text or ""))


def letters(text: str) -> bytes:
    """Lower-case UTF-8 bytes of ``text`` without ASCII digits and marks, which tell nothing of a language."""
    return text.lower().encode("utf-8", "replace").translate(_LINE_ENDS, _MARKS)


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Moves of the smallest automaton that reads every substring of ``sample`` from state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in sample:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
        last = new
    return moves


class CrossParser:
    """Counts the phrases of texts against one sample per language.

    Symbol 0 ends a stretch, symbol 1 stands for bytes that no sample has.
    ``tables`` hold, for each state and symbol, the row of the next state times
    four plus the number of phrases that the step ends.
    """

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        known = sorted(set().union(*samples.values()))
        self.symbols = np.ones(256, np.int32)
        self.symbols[known] = np.arange(len(known)) + 2
        width = len(known) + 2
        self.tables = [self._table(suffix_automaton(samples[name]), width) for name in self.languages]

    def _table(self, moves: list[dict[int, int]], width: int) -> np.ndarray:
        root = np.full(width, 1, np.int32)  # a byte without a match is a phrase of its own
        root[0] = 0
        for symbol, target in moves[0].items():
            root[self.symbols[symbol]] = target * width * 4
        table = np.tile(root + 1, (len(moves), 1))  # elsewhere a failed match first ends the phrase before it
        table[0] = root
        for state, row in enumerate(moves):
            for symbol, target in row.items():
                table[state, self.symbols[symbol]] = target * width * 4
        return table.ravel()

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Number of phrases of each text (rows) in each language (columns)."""
        sizes = np.array([len(t) for t in texts])
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        counts = np.zeros((len(texts), len(self.languages)))
        if not len(owner):
            return counts
        cells = np.zeros(len(owner) * BLOCK, np.int32)
        begins = (np.cumsum(blocks) - blocks) * BLOCK
        for text, begin in zip(texts, begins):
            cells[begin:begin + len(text)] = self.symbols[np.frombuffer(text, np.uint8)]
        columns = np.zeros((BLOCK + 1, len(owner)), np.int32)
        columns[:BLOCK] = cells.reshape(-1, BLOCK).T
        for k, table in enumerate(self.tables):
            state, ended = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32)
            for column in columns:
                step = table[state + column]
                ended += step & 3
                state = step >> 2
            counts[:, k] = np.bincount(owner, ended, len(texts))
        return counts

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; see ``identify_languages``."""
        lettered = [has_letter(t) for t in texts]
        data = [letters(t) if has else b"" for t, has in zip(texts, lettered)]
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rates = self.phrases(data) / np.maximum([[len(d)] for d in data], 1)
        best = rates.argmin(axis=1)
        least = rates[np.arange(len(texts)), best]
        rates[np.arange(len(texts)), best] = np.inf
        second = rates.min(axis=1)
        scores = np.ones(len(texts)) if len(self.languages) == 1 else second / np.maximum(least + second, 1e-12)
        return ([self.languages[b] if has else UNDETERMINED for b, has in zip(best, lettered)],
                [float(s) if has else 0.0 for s, has in zip(scores, lettered)])


def learn_languages(labelled: DataFrame, text_col: str, lang_col: str, order_col: str,
                    sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> CrossParser:
    """Fit a parser on a bounded sample: ``sample_docs`` random documents of each language.

    Short texts are taken only where long ones are too few, and then up to
    ``sample_bytes``. The draw depends on ``order_col`` and the texts' lengths
    alone, so a rerun learns the same.
    """
    share = sample_bytes // sample_docs
    # The piece of a long text may begin anywhere in it.
    start = (1 + F.pmod(F.xxhash64(order_col, F.lit(1)), F.greatest(F.length(text_col) - share, F.lit(0)) + 1)).cast("int")
    draw = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("id"))
    pick = Window.partitionBy("lang").orderBy("short", draw, "id")
    known = (labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
             .select(F.col(lang_col).alias("lang"), F.col(order_col).alias("id"),
                     (F.length(F.trim(text_col)) < share // 2).alias("short"),
                     F.substring(F.col(text_col), start, F.lit(share)).alias("text")))
    # Two rows for each language, of which the driver gets whole samples anyway.
    counts = known.groupBy("lang", "short").agg(F.count("*").alias("rows"))
    drawn = F.when(F.col("short"), among_smallest(draw, sample_bytes // SHORT_BYTES, F.col("rows"))).otherwise(
        among_smallest(draw, sample_docs, F.col("rows")))
    rows = (known.join(F.broadcast(counts), ["lang", "short"]).where(drawn).drop("rows")
            .withColumn("place", F.row_number().over(pick)).where(F.col("place") <= sample_bytes // SHORT_BYTES)
            .where(F.col("short") | (F.col("place") <= sample_docs)).orderBy("lang", "place").collect())
    samples: dict[str, list[str]] = {}
    size: dict[str, int] = {}
    filled = {r.lang for r in rows if not r.short and r.place == sample_docs}
    for r in rows:
        if r.short and (r.lang in filled or size.get(r.lang, 0) >= sample_bytes):
            continue
        samples.setdefault(r.lang, []).append(r.text)
        size[r.lang] = size.get(r.lang, 0) + len(r.text.encode("utf-8", "replace"))
    return _parser(without_foreign(samples))


def _parser(samples: dict[str, list[str]]) -> CrossParser:
    return CrossParser({name: letters("\n".join(texts)) for name, texts in samples.items()})


def without_foreign(samples: dict[str, list[str]]) -> dict[str, list[str]]:
    """Drop sample texts that read as another language.

    A document labelled with its main language may quote others. Each half of
    the sample is judged by a parser of the other half; a language whose texts
    would all go keeps them.
    """
    kept: dict[str, list[str]] = {name: [] for name in samples}
    for half in (0, 1):
        judge = _parser({name: texts[1 - half::2] for name, texts in samples.items() if len(texts) > 1})
        for name, texts in samples.items():
            mine = texts[half::2]
            kept[name] += [t for t, found in zip(mine, judge.predict(mine)[0])
                           if found == name or name not in judge.languages]
    return {name: kept[name] or texts for name, texts in samples.items()}


def identify_languages(docs: DataFrame, parser: CrossParser, id_col: str = "doc_id",
                       text_col: str = "text", kept_in: str | None = None) -> DataFrame:
    """Language of every whole text: id, ``lang_pred`` and ``score``.

    With ``kept_in``, each row also carries its whole input row in a struct of that name,
    which saves a join with the texts.

    The score compares the phrase counts of the best two languages: 0.5 for a
    tie (the first name in alphabetical order wins), near 1 for a sure choice.
    A null text or one without any letter is ``und`` with score 0, and so is
    every text if nothing was learned. Repeated rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(parser)  # its size follows the sample bounds

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1_000):
                part = batch.slice(k, 1_000)
                names, scores = shared.value.predict(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), *part.columns[2:]],
                    ["doc_id", "lang_pred", "score", *[kept_in] * (kept_in is not None)])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = StructType.fromDDL(f"doc_id {kind}, lang_pred string, score double")
    whole = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(kept_in)] if kept_in is not None else []
    if whole:
        schema = schema.add(kept_in, docs.select(*whole).schema[0].dataType)
    return docs.select(id_col, F.col(text_col).cast("string"), *whole).mapInArrow(predict, schema)


def learn_from_labels(docs: DataFrame) -> CrossParser:
    """Fit a parser on the labels of ``docs``, leaving a third of them out."""
    return learn_languages(docs.where(~held_out(F.col("doc_id"))), "text", "lang", "doc_id")


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict languages of ``docs`` from its own labels, leaving a third of them out of the training."""
    return identify_languages(docs, learn_from_labels(docs)).withColumn("held_out", held_out(F.col("doc_id"))).select(
        "doc_id", "held_out", "lang_pred", "score")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every text in the ``documents`` table."""
    return document_languages(read_table(spark, sf_dir, "documents"))
