"""Near-duplicate documents by SimHash, with candidates pruned on a ring of segments.

Cut a 64-bit fingerprint into four segments that form a ring. If two
fingerprints differ in at most three bits, some segment starts a chain in
which every run of consecutive segments stays within its share of the three:
0 bits after one segment, 1 after two, 2 after three and 3 after all four.
(Were each start to break its share at some point, the broken runs would add
up to more than three around the ring.)

So candidates agree in one whole segment and in three of the four parts of the
next one, which makes a key of 28 bits for each of 4 x 4 choices. Candidates
under one key are then held to the rest of the chain and last to the full
distance. Equal fingerprints count once, and of the links found under a key only a
tree is kept, so a group of many copies never turns into all its pairs.
"""
from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import join_roots, label_components
from strata.llm.tables import join_groups, read_table, saved

SHINGLE = 3
MAX_DISTANCE = 3
SEGMENTS, SEGMENT_BITS, PARTS = 4, 16, 4
# Keys are compared in memory in runs of about so many rows, always whole keys.
RUN_ROWS = 100_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the text's word shingles, as a signed integer; 0 without words.

    Letters A to Z are lower-cased and words end at ASCII white space. A text
    of fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    breaks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32).tolist()
    begins = [0, *[b + 1 for b in breaks]]
    ends = [*breaks, len(line)][shingle - 1:] or [len(line)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, map(slice, begins, ends)), repeat(42)),
                         np.uint64, len(ends))
    planes = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.concatenate([np.bincount(planes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits(set_bits * 2 > len(ends), bitorder="little").view(np.int64)[0])


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``print`` (64 bits as a long) of every whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or "", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, "doc_id long, print long")


def _keys(fingerprint: str, max_distance: int):
    """Array expression with one key for each start of the ring and each left-out part of the next segment."""
    if max_distance > SEGMENTS - 1:
        raise ValueError(f"at most {SEGMENTS - 1} differing bits can be found with {SEGMENTS} segments")
    value, keys = F.col(fingerprint), []
    for start in range(SEGMENTS):
        turned = value if not start else F.shiftrightunsigned(value, SEGMENT_BITS * start).bitwiseOR(
            F.shiftleft(value, 64 - SEGMENT_BITS * start))
        for part in range(PARTS):
            kept = 0xFFFFFFFF & ~(0xF << (SEGMENT_BITS + 4 * part))
            keys.append(turned.bitwiseAND(F.lit(kept)).bitwiseOR(F.lit((start * PARTS + part) << 32)))
    return F.array(*keys)


def _near(a: np.ndarray, b: np.ndarray, start: np.ndarray, max_distance: int) -> np.ndarray:
    """True where the chain from ``start`` keeps to its shares and the full distance is small enough."""
    apart, total, fine = a ^ b, np.zeros(len(a), np.int64), np.ones(len(a), bool)
    for length in range(1, SEGMENTS + 1):
        turn = (SEGMENT_BITS * ((start + length - 1) % SEGMENTS)).astype(np.uint64)
        total += np.bitwise_count((apart >> turn) & np.uint64((1 << SEGMENT_BITS) - 1))
        fine &= total * SEGMENTS <= length * max_distance
    return fine


def _links(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smaller id) that join what lies near each other under equal, sorted ``keys``."""
    nodes, node = np.unique(ids, return_inverse=True)
    root = np.arange(len(nodes))
    rows, gap = np.arange(len(keys)), 0
    while len(rows):  # compare every row with the one ``gap`` places on, as long as the key is the same
        gap += 1
        rows = rows[rows + gap < len(keys)]
        rows = rows[keys[rows] == keys[rows + gap]]
        open_ = rows[root[node[rows]] != root[node[rows + gap]]]
        near = open_[_near(prints[open_], prints[open_ + gap], (keys[open_] >> 32) // PARTS, max_distance)]
        join_roots(root, node[near], node[near + gap])
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(id, other)`` that connect all ``print`` values at most ``max_distance`` bits apart.

    ``prints`` has distinct fingerprints with an ``id`` each. Two fingerprints
    are connected by these links exactly if a chain of near ones joins them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            keys, values, ids = (table.column(k).to_numpy() for k in range(3))
            found = _links(keys, values.view(np.uint64), ids, max_distance)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["id", "other"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < RUN_ROWS:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(0).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if last:
                yield links(table.slice(0, last))
                held = table.slice(last).combine_chunks().to_batches()
        if held:
            yield links(pa.Table.from_batches(held).combine_chunks())

    keyed = prints.select(F.explode(_keys("print", max_distance)).alias("key"), "print", "id")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "id long, other long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to. Null and
    empty texts have fingerprint 0 and are linked like others. Repeated rows
    come back repeated; rows that share an id are linked. A null id is never a
    ``component_id`` unless its whole group has none.
    """
    prints = saved(fingerprint_documents(docs, id_col, text_col, shingle), "fingerprints")
    groups = saved(prints.groupBy("print").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "groups")
    labels = label_components(link_fingerprints(groups.where("id IS NOT NULL"), max_distance))
    groups = saved(groups.join(labels, "id", "left").select(
        "print", "copies", F.coalesce("component", "id").alias("component_id")), "components")
    return join_groups(prints, groups, "print", "copies", "doc_id").select("doc_id", "print", "component_id")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every text in the ``documents`` table."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
