"""Repeated byte strings against a plain count of all windows, on small texts and odd ones."""

import random
from collections import Counter

import pytest

from strata.llm import byte_repeats


def expected(texts):
    """Bytes removed, runs removed and bytes kept, by counting every window of every text."""
    texts = [(t or "").encode() for t in texts]
    windows = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if windows[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def prose(draw, size):
    return "".join(draw.choices("abcdefgh éß\n", k=size))


def corpus(seed):
    draw = random.Random(seed)
    common = [prose(draw, n) for n in (150, 199, 200, 201, 260, 900)]
    texts = [prose(draw, draw.randint(0, 300)) + draw.choice(common) + prose(draw, draw.randint(0, 300)) + draw.choice(common)
             for _ in range(25)]
    near = prose(draw, 1500)
    texts += [near, near[:700] + "X" + near[700:], near, "y" * 199, "z" * 200, "ab" * 400, "q" * 1000, "ab" * 99, None, "", "one"]
    return texts + [common[4], common[4] + "!", prose(draw, 250) * 2]


@pytest.mark.parametrize("seed, run_bytes, part_bytes", [(1, 1_000_000, 3_000), (2, 700, 9_000), (3, 1_000_000, 10**9)])
def test_every_window_counted(spark, monkeypatch, seed, run_bytes, part_bytes):
    texts = corpus(seed)
    docs = spark.createDataFrame([(k, t, 1, "d", 2) for k, t in enumerate(texts)],
                                 "doc_id long, text string, part int, digest string, copies int")
    # Functions sent to other processes carry constants along only as arguments, so small runs are tested here.
    monkeypatch.setattr(byte_repeats, "RUN_BYTES", run_bytes)
    whole = [(t or "").encode() for t in texts]
    runs = list(byte_repeats.lay_out(whole))
    covered = sorted((k, at + i - start) for run in runs for (k, at, start), end in
                     zip(run.pieces, [*[p[2] for p in run.pieces[1:]], len(run.limit)]) for i in range(start, end - 199))
    assert covered == sorted((k, i) for k, t in enumerate(whole) for i in range(len(t) - 199))
    cut = byte_repeats.cut_repeats(byte_repeats.distinct_texts(docs), byte_repeats.text_bytes(docs), part_bytes)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in byte_repeats.for_documents(docs, cut).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "k" * 300), (None, "k" * 300), (1, "a"), (1, None)], "doc_id long, text string")
    cut = byte_repeats.cut_repeats(byte_repeats.distinct_texts(docs), byte_repeats.text_bytes(docs))
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in byte_repeats.for_documents(docs, cut).collect())
    assert got == [(0, 300, 300), (0, 300, 300), (1, 0, 0), (1, 1, 0)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    cut = byte_repeats.cut_repeats(byte_repeats.distinct_texts(docs), byte_repeats.text_bytes(docs))
    assert byte_repeats.for_documents(docs, cut).collect() == []
