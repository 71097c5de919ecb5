"""Remove byte strings of 200 bytes and more that the corpus holds more than once.

Prefix-free parsing keeps the work small where text repeats. A rolling hash over 12 bytes
marks triggers. A phrase reaches from one trigger to the end of the next, so
phrases depend on nothing but the bytes they hold, and equal passages fall into equal phrases.

1. Texts that occur several times are reduced to one each; all of such a text is a repeat.
2. The dictionary of phrases is gathered over the corpus. A string of 200 bytes can only
   repeat if every phrase inside it does, which rules out most places at once.
3. The remaining places are brought into one order over the corpus. A place is named by the
   rest of its phrase (a suffix of the dictionary) and what follows up to 200 bytes (a suffix of
   the parse). Sorted by these names, equal strings are neighbours.

Names are 64-bit fingerprints: the order need not be alphabetical to bring equal strings
together. Tasks exchange sorted lists of names, each name once per task however many places
have it, so no common passage gathers anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import join_groups, read_table, saved

WINDOW = 200
TRIGGER = 12
# One place in so many is a trigger.
TRIGGER_EVERY = 24
# Texts are dealt into parts of about so many bytes, and hashed so many at a time.
PART_BYTES = 8_000_000
RUN_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_NAMES = "part int, home int, once binary, more binary"
_FOUND = "part int, range int, marks binary"
# Names of phrases only rule places out, so 48 bits are enough.
_SHORT = np.uint64(0xFFFFFFFFFFFF0000)


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Run(NamedTuple):
    """Pieces of texts laid end to end, to be hashed together."""

    sums: np.ndarray
    down: np.ndarray
    limit: np.ndarray  # for each byte: where its piece ends
    pieces: list[tuple[int, int, int]]  # number of the text, place in the text, place in the run

    def names(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A fingerprint of the bytes between each begin and end, wherever they stand."""
        x = (self.sums[ends] - self.sums[begins]) * self.down[begins]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Begins and ends of all phrases that fit into a window."""
        places = np.arange(max(0, len(self.limit) - TRIGGER + 1))
        triggers = np.flatnonzero((self.names(places, places + TRIGGER) < np.uint64((1 << 64) // TRIGGER_EVERY))
                                  & (places + TRIGGER <= self.limit[places]))
        begins, ends = triggers[:-1], triggers[1:] + TRIGGER
        fits = (self.limit[begins] == self.limit[triggers[1:]]) & (ends - begins <= WINDOW)
        return begins[fits], ends[fits]


def lay_out(texts: list[bytes]) -> Iterator[Run]:
    """All texts of at least a window, long ones in pieces that overlap so that each window lies in one piece."""
    up = _powers(_BASE, RUN_BYTES + 2 * WINDOW)
    down = _powers(pow(_BASE, -1, 1 << 64), RUN_BYTES + 2 * WINDOW)

    def run(held: list[tuple[int, int, bytes]]) -> Run:
        sizes = np.array([len(piece) for _, _, piece in held])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(piece for _, _, piece in held), np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
        return Run(sums, down, np.repeat(ends, sizes),
                   [(k, at, int(end) - len(piece)) for (k, at, piece), end in zip(held, ends)])

    held, size = [], 0
    for k, text in enumerate(texts):
        for at in range(0, len(text) - WINDOW + 1, RUN_BYTES):
            piece = text[at:at + RUN_BYTES + WINDOW - 1]
            if held and size + len(piece) > RUN_BYTES:
                yield run(held)
                held, size = [], 0
            held.append((k, at, piece))
            size += len(piece)
    if held:
        yield run(held)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """True for each value that the sorted array ``known`` has."""
    if not len(known):
        return np.zeros(len(values), bool)
    # A table of low bits settles most values that are unknown.
    mask = np.uint64((1 << max(10, (8 * len(known)).bit_length())) - 1)
    table = np.zeros(int(mask) + 1, bool)
    table[known & mask] = True
    found = table[values & mask]
    maybe = np.flatnonzero(found)
    rest = values[maybe]
    found[maybe] = known[np.minimum(np.searchsorted(known, rest), len(known) - 1)] == rest
    return found


def _open_windows(run: Run, repeated: np.ndarray) -> np.ndarray:
    """Places where a window begins in which every phrase is one of ``repeated``."""
    begins, ends = run.phrases()
    unique = ~_among(run.names(begins, ends) & _SHORT, repeated)
    size = len(run.limit)
    # A phrase that occurs once rules out the windows around it, which begin between these places.
    first, last = np.maximum(ends[unique] - WINDOW, 0), begins[unique] + 1
    ruled_out = np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(last, minlength=size + 1))[:size]
    return np.flatnonzero((ruled_out == 0) & (np.arange(size) + WINDOW <= run.limit))


def _unpacked(lists: pa.ChunkedArray) -> np.ndarray:
    """Names packed by :func:`_packed`, from all rows in turn."""
    rows = [np.frombuffer(x, np.uint8).reshape(8, -1).T for x in lists.to_pylist() if x]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, 8), np.uint8), *rows])).view(np.uint64).ravel()


def _packed(names: np.ndarray) -> bytes:
    """Sorted names with equal bytes of all names together, as leading bytes then compress well."""
    return np.ascontiguousarray(names.view(np.uint8).reshape(-1, 8).T).tobytes()


class Names:
    """The distinct names that one part lists, in order, and where they pass from one range to the next."""

    def __init__(self, names: list[np.ndarray], parts: int):
        distinct, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *names]), return_counts=True)
        self.once, self.more, self.parts = distinct[counts == 1], distinct[counts > 1], parts
        self.edges = np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)

    def to_table(self, home: int) -> pa.Table:
        """One row for each range."""
        lists = [np.split(x, np.searchsorted(x, self.edges)) for x in (self.once, self.more)]
        rows = [(k, _packed(once), _packed(more)) for k, (once, more) in enumerate(zip(*lists)) if len(once) + len(more)]
        return pa.table([pa.array([r[0] for r in rows], pa.int32()), pa.array([home] * len(rows), pa.int32()),
                         pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.binary())],
                        ["part", "home", "once", "more"])

    def repeated(self, answers: pa.Table) -> np.ndarray:
        """Names that the corpus has more than once, sorted; ``answers`` mark them among those that this part has once."""
        marks = dict(zip(answers.column("range").to_pylist(), answers.column("marks").to_pylist()))
        cuts = [0, *np.searchsorted(self.once, self.edges).tolist(), len(self.once)]
        found = [self.once[low:high][np.unpackbits(np.frombuffer(marks[k], np.uint8), count=high - low).astype(bool)]
                 for k, (low, high) in enumerate(zip(cuts, cuts[1:])) if k in marks]
        return np.sort(np.concatenate([self.more, *found]))


def _answers(names: DataFrame) -> DataFrame:
    """Mark for each part which of the names it has once are in other parts too: one bit for each name."""

    def compare(lists: pa.Table) -> pa.Table:
        once, rows = lists.column("once"), []
        distinct, counts = np.unique(np.concatenate([_unpacked(once), np.repeat(_unpacked(lists.column("more")), 2)]),
                                     return_counts=True)
        known = distinct[counts > 1]
        for k, home in enumerate(lists.column("home").to_pylist()):
            marks = _among(_unpacked(once.slice(k, 1)), known)
            if marks.any():
                rows.append((home, np.packbits(marks).tobytes()))
        return pa.table([pa.array([h for h, _ in rows], pa.int32()), pa.array(lists.column("part")[:1].to_pylist() * len(rows),
                         pa.int32()), pa.array([m for _, m in rows], pa.binary())], ["part", "range", "marks"])

    return names.groupBy("part").applyInArrow(compare, _FOUND)


def _cut(text: bytes, begins: np.ndarray) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed and bytes kept when the windows at ``begins`` go."""
    change = np.bincount(begins, minlength=len(text) + 1) - np.bincount(begins + WINDOW, minlength=len(text) + 1)
    gone = np.cumsum(change)[:-1] > 0
    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
    return int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def distinct_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each ``text`` once, with its ``digest`` and number of ``copies``; null texts count as empty."""
    return (docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
            .groupBy("text").agg(F.count(F.lit(1)).alias("copies")).withColumn("digest", F.sha2("text", 256)))


def cut_repeats(texts: DataFrame, total_bytes: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """Cut repeated strings out of ``texts``, which come from :func:`distinct_texts`.

    Returns ``digest``, ``copies``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``. What is kept is binary, as a cut may split a
    character. ``total_bytes`` decides the number of parts.
    """
    parts = total_bytes // part_bytes + 1
    texts = texts.withColumn("part", F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int"))

    def encoded(table: pa.Table) -> list[bytes]:
        return table.column("text").cast(pa.binary()).to_pylist()

    def phrases_of(whole: list[bytes]) -> Names:
        return Names([run.names(*run.phrases()) & _SHORT for run in lay_out(whole)], parts)

    def open_windows(whole: list[bytes], answers: pa.Table) -> list[tuple[list, np.ndarray, np.ndarray]]:
        """The pieces of each run of texts with the places where a repeat may begin, and the names of these."""
        repeated, found = phrases_of(whole).repeated(answers), []
        for run in lay_out(whole) if len(repeated) else ():
            places = _open_windows(run, repeated)
            found.append((run.pieces, places, run.names(places, places + WINDOW)))
        return found

    def list_phrases(table: pa.Table) -> pa.Table:
        return phrases_of(encoded(table)).to_table(table.column("part")[0].as_py())

    def list_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        home = answers.column("part")[0].as_py() if answers.num_rows else 0
        return Names([names for _, _, names in open_windows(encoded(table), answers)], parts).to_table(home)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        whole, copies = encoded(table), table.column("copies").to_pylist()
        about_phrases = pc.equal(answers.column("about"), "phrases")
        found = open_windows(whole, answers.filter(about_phrases))
        known = Names([names for _, _, names in found], parts).repeated(answers.filter(pc.invert(about_phrases)))
        begins: dict[int, list[np.ndarray]] = {}
        for pieces, places, names in found:
            places = places[_among(names, known)]
            cuts = np.searchsorted(places, [start for _, _, start in pieces[1:]])
            for (k, at, start), mine in zip(pieces, np.split(places, cuts)):
                if len(mine):
                    begins.setdefault(k, []).append(mine - start + at)
        rows = []
        for k, text in enumerate(whole):
            if copies[k] > 1 and len(text) >= WINDOW:
                rows.append((len(text), 1, b""))
            else:
                rows.append(_cut(text, np.concatenate(begins[k])) if k in begins else (0, 0, text))
        return pa.table([table.column("digest"), table.column("copies"), pa.array([len(t) for t in whole], pa.int64()),
                         pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                         pa.array([r[2] for r in rows], pa.binary())],
                        ["digest", "copies", "n_bytes", "n_removed", "n_spans", "kept"])

    # Spark deals the texts out once; all three steps read that one shuffle.
    phrases = _answers(texts.groupBy("part").applyInArrow(list_phrases, _NAMES))
    windows = _answers(texts.groupBy("part").cogroup(phrases.groupBy("part")).applyInArrow(list_windows, _NAMES))
    both = phrases.withColumn("about", F.lit("phrases")).union(windows.withColumn("about", F.lit("windows")))
    return texts.groupBy("part").cogroup(both.groupBy("part")).applyInArrow(
        cut, "digest string, copies long, n_bytes long, n_removed long, n_spans long, kept binary")


def for_documents(docs: DataFrame, cut: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` of every row of ``docs`` with what :func:`cut_repeats` found for its text."""
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")), 256).alias("digest"))
    return join_groups(rows, saved(cut, "repeated-strings"), "digest", "copies", "doc_id").drop("digest", "copies")


def text_bytes(docs: DataFrame, text_col: str = "text") -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes removed from every text of the ``documents`` table, and a digest of the bytes kept."""
    docs = read_table(spark, sf_dir, "documents")
    cut = cut_repeats(distinct_texts(docs), text_bytes(docs))
    return for_documents(docs, cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept"))
