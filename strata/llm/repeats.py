"""Remove long passages that also occur in an earlier document.

A window is a run of 50 words. A word goes if some window over it also starts
in a document with a smaller id. Repeats are found by fixed-block anchors:

1. Each document is cut into blocks of 25 words that do not overlap. Every
   window holds one whole block of its document, so the blocks are an index of
   all windows at a 25th of their number.
2. Every run of 25 words, at any place of any document, is looked up in the index.
3. Around each hit the windows are compared in full. Neighbouring windows that
   agree with an earlier document make up the longest exact repeat.

Hashes stand for runs of words. A task sends each hash on once, however many
of its documents share it, so a passage in millions of documents costs one entry
per task. Hashes travel packed by hash range, and answers packed by document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table

WINDOW = 50
# Windows are compared in memory for documents of about so many words at a time.
RUN_WORDS = 1_500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_PROBES = "part int, home int, blocks binary, others binary"
_HITS = "part int, hits binary"
_ENTRIES = "part int, size int, hashes binary, docs binary, places binary"
_ANSWERS = "part int, docs binary, places binary"
_POWERS: dict[str, np.ndarray] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < count:
        size = max(count, 1 << 16)
        for name, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:count], _POWERS["down"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _runs(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[begin:end]`` for each pair, independent of where the run stands."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return _mix((sums[ends] - sums[begins]) * down[begins])


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word; words end at ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~_SPACES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return _runs(data.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words, by the place where it begins."""
    begins = np.arange(max(0, len(words) - length + 1))
    return _runs(words, begins, begins + length)


def _short(hashes: np.ndarray) -> np.ndarray:
    """48 bits are enough to look up blocks, as windows are compared in full afterwards."""
    return hashes >> np.uint64(16)


def _planes(values: np.ndarray) -> bytes:
    """Bytes of sorted numbers with equal places together, as equal leading bytes then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unplaned(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _follows_smaller(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For sorted ``hashes``: True where a smaller document has the same hash."""
    if not len(hashes):
        return np.zeros(0, bool)
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    sizes = np.diff(np.append(first, len(hashes)))
    return docs != np.repeat(np.minimum.reduceat(docs, first), sizes)


def _by_document(docs: np.ndarray, places: np.ndarray, parts: int) -> Iterator[tuple]:
    """Answers packed for the part that each document belongs to."""
    part = (docs % parts).astype(np.int32)
    order = np.lexsort((places, docs, part))
    part, docs, places = part[order], docs[order], places[order]
    cuts = np.flatnonzero(np.diff(part)) + 1
    for p, d, w in zip(np.split(part, cuts), np.split(docs, cuts), np.split(places, cuts)):
        if len(p):
            yield int(p[0]), _planes(d), _planes(w)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    """Rows as an Arrow table; ``schema`` has int and binary columns only."""
    fields = [field.split() for field in schema.split(", ")]
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.table({name: pa.array([r[k] for r in rows], kinds[kind]) for k, (name, kind) in enumerate(fields)})


def _hashed_documents(texts: pa.Table) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Ids and word hashes of the documents, for some ``RUN_WORDS`` words at a time."""
    held, words = [], 0
    for doc, text in zip(texts.column("doc").to_pylist(), texts.column("text")):
        hashes = word_hashes((text.as_py() or "").encode("utf-8", "replace"))
        held.append((doc, hashes))
        words += len(hashes)
        if words >= RUN_WORDS:
            yield held
            held, words = [], 0
    yield held


def _range_cuts(hashes: np.ndarray, parts: int, bits: int) -> np.ndarray:
    """Where sorted hashes of so many bits pass from one of ``parts`` equal ranges to the next."""
    return np.searchsorted(hashes, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << bits) // parts))


def _block_hits(texts: DataFrame, parts: int, block: int) -> DataFrame:
    """For each part of the documents, the runs of words that are a block in one place and also stand in another.

    A task lists the hashes of its blocks, and those of all other runs. A hash
    that it has as a block and once more is in both lists.
    """

    def probe(texts: pa.Table) -> pa.Table:
        home, rows = texts.column("part")[0].as_py(), []
        for held in _hashed_documents(texts):
            runs = [_short(run_hashes(words, block)) for _, words in held]
            blocks, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *[r[::block] for r in runs]]),
                                       return_counts=True)
            others = [np.delete(r, np.s_[::block]) for r in runs]
            others = np.unique(np.concatenate([blocks[counts > 1], *others]))
            cut = [np.split(h, _range_cuts(h, parts, 48)) for h in (blocks, others)]
            rows += [(part, home, _planes(b), _planes(o)) for part, (b, o) in enumerate(zip(*cut)) if len(b) + len(o)]
        return _table(rows, _PROBES)

    def look_up(probes: pa.Table) -> pa.Table:
        blocks = [_unplaned(b, np.uint64) for b in probes.column("blocks").to_pylist()]
        others = [_unplaned(o, np.uint64) for o in probes.column("others").to_pylist()]
        index, counts = np.unique(np.concatenate(blocks), return_counts=True)
        found = [o[_among(o, index)] for o in others]
        shared = np.union1d(index[counts > 1], np.concatenate(found))
        rows = []
        for home, b, f in zip(probes.column("home").to_pylist(), blocks, found):
            hits = np.union1d(b[_among(b, shared)], f)
            if len(hits):
                rows.append((home, _planes(hits)))
        return _table(rows, _HITS)

    return texts.groupBy("part").applyInArrow(probe, _PROBES).groupBy("part").applyInArrow(look_up, _HITS)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """True for each value that the sorted array ``known`` has."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _pack_windows(held: list[tuple[int, np.ndarray, np.ndarray]], parts: int) -> Iterator[tuple]:
    """Pack windows, given as id, hashes and places: open ones by hash range, settled ones by document (size 0)."""
    hashes = np.concatenate([np.zeros(0, np.uint64), *[h for _, h, _ in held]])
    if not len(hashes):
        return
    docs = np.repeat(np.array([d for d, _, _ in held], np.int64), [len(h) for _, h, _ in held])
    places = np.concatenate([p for _, _, p in held]).astype(np.uint32)
    order = np.argsort(hashes)
    hashes, docs, places = hashes[order], docs[order], places[order]
    late = _follows_smaller(hashes, docs)
    for part, d, w in _by_document(docs[late], places[late], parts):
        yield part, 0, b"", d, w
    hashes, docs, places = hashes[~late], docs[~late], places[~late]  # never empty
    low = docs.min()
    width = np.uint16 if docs.max() - low < 1 << 16 else np.uint64
    short = np.uint16 if places.max() < 1 << 16 else np.uint32
    cuts = _range_cuts(hashes, parts, 64)
    for part, (h, d, w) in enumerate(zip(*(np.split(x, cuts) for x in (hashes, docs, places)))):
        if len(h):
            yield part, len(h), _planes(h), low.tobytes() + _planes((d - low).astype(width)), _planes(w.astype(short))


def _windows_at_hits(texts: DataFrame, hits: DataFrame, parts: int, window: int, block: int) -> DataFrame:
    """Extend every hit of a block to the windows over it, packed for comparison."""

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        known = [_unplaned(h, np.uint64) for h in hits.column("hits").to_pylist()]
        known = np.unique(np.concatenate([np.zeros(0, np.uint64), *known]))
        rows = []
        for held in _hashed_documents(texts) if len(known) else ():
            windows = []
            for doc, words in held:
                count = len(words) - window + 1
                at = np.flatnonzero(_among(_short(run_hashes(words, block)), known)) if count > 0 else ()
                if len(at):
                    change = np.bincount(np.maximum(at + block - window, 0), minlength=len(words) + 1)
                    change -= np.bincount(at + 1, minlength=len(words) + 1)
                    places = np.flatnonzero(np.cumsum(change)[:count])
                    windows.append((doc, _runs(words, places, places + window), places))
            rows += _pack_windows(windows, parts)
        return _table(rows, _ENTRIES)

    return texts.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(extend, _ENTRIES)


def _late_windows(entries: DataFrame, parts: int) -> DataFrame:
    """Answers for all windows that a smaller document has too."""

    def compare(table: pa.Table) -> pa.Table:
        hashes, docs, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        settled = table.filter(pc.equal(table.column("size"), 0)).select(["part", "docs", "places"])
        table = table.filter(pc.greater(table.column("size"), 0))
        for size, h, d, w in zip(*(table.column(n).to_pylist() for n in ("size", "hashes", "docs", "places"))):
            hashes.append(_unplaned(h, np.uint64))
            width = np.uint16 if len(d) - 8 == 2 * size else np.uint64
            docs.append(np.frombuffer(d[:8], np.int64)[0] + _unplaned(d[8:], width).astype(np.int64))
            places.append(_unplaned(w, np.uint16 if len(w) == 2 * size else np.uint32).astype(np.uint32))
        hashes, docs, places = map(np.concatenate, (hashes, docs, places))
        order = np.argsort(hashes)
        docs, places = docs[order], places[order]
        late = _follows_smaller(hashes[order], docs)
        found = _table(list(_by_document(docs[late], places[late], parts)), _ANSWERS)
        return pa.concat_tables([settled.cast(found.schema), found])

    return entries.groupBy("part").applyInArrow(compare, _ANSWERS)


def keep_first_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left, joined by spaces) of every document.

    Windows are judged on the input, not on what is left. Null texts have no
    words. Rows that share an id never remove each other's words and should
    have the same text; a null id counts as larger than all others.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) | 1
    last = (1 << 63) - 1
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("doc"),
                        F.col(text_col).cast("string").alias("text"))
    # Spark deals the texts out once; all three steps below read that one shuffle.
    texts = texts.withColumn("part", F.pmod("doc", F.lit(parts)).cast("int"))
    block = (window + 1) // 2  # the longest that fits whole into a window wherever that begins
    hits = _block_hits(texts, parts, block)
    answers = _late_windows(_windows_at_hits(texts, hits, parts, window, block), parts)

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = [(_unplaned(d, np.int64), _unplaned(w, np.uint32))
                 for d, w in zip(answers.column("docs").to_pylist(), answers.column("places").to_pylist())]
        owner = np.concatenate([np.zeros(0, np.int64), *[d for d, _ in pairs]])
        places = np.concatenate([np.zeros(0, np.uint32), *[w for _, w in pairs]])
        order = np.argsort(owner)
        owner, places = owner[order], places[order].astype(np.int64)
        rows = []
        for doc, text in zip(texts.column("doc").to_pylist(), texts.column("text")):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            begins = places[np.searchsorted(owner, doc):np.searchsorted(owner, doc, "right")]
            begins = begins[begins + window <= len(words)]
            removed = 0
            if len(begins):
                change = np.bincount(begins, minlength=len(words) + 1) - np.bincount(begins + window,
                                                                                   minlength=len(words) + 1)
                keep = np.cumsum(change)[:-1] == 0
                removed = len(words) - int(keep.sum())
                kept = list(compress(words, keep.tolist()))
            else:
                kept = words
            rows.append((None if doc == last else doc, len(words), removed, b" ".join(kept).decode("utf-8")))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.table([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                        ["doc_id", "n_words", "n_removed", "kept"])

    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every text of the ``documents`` table, and a digest of the words kept."""
    kept = keep_first_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
