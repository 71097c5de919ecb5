"""Spelling variants against plain comparisons of all pairs, on small and random vocabularies."""

import random
import re
from collections import Counter

from strata.llm import spelling


def one_edit(a, b):
    """Exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def grouped(counts):
    """Expected rows by comparing every word with every other."""
    form, rows = {}, {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        form[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        rows[w] = [form[w], w, n, len(near), counts.get(form[w])]
    for w in rows:
        while form[rows[w][1]]:
            rows[w][1] = form[rows[w][1]]
    return {(w, *row) for w, row in rows.items()}


def vocabulary(seed, size):
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(size)}
    words |= {w[:k] + draw.choice(["", "zz", "a"]) + w[k + 1:] for w in list(words) for k in (0, 3, len(w) - 1)}
    return {w: 5 * 4 ** draw.randint(0, 6) for w in sorted(words) if len(w) >= 6}


def test_index_finds_all_neighbours():
    words = list(vocabulary(1, 150)) + ["long" * 500, "long" * 500 + "x"]
    index = spelling.PositionIndex(words)
    for word in [*words, "", "a", "abcdefghijklmnop"]:
        assert sorted(index.near(word)) == sorted(v for v in words if one_edit(word, v))
    assert list(spelling.PositionIndex([]).near("word")) == []


def test_variants_as_compared_pair_by_pair(spark):
    counts = vocabulary(2, 120) | {"écoleés": 5, "ecoleés": 30, "ecolees": 200, "separate": 1000, "seperate": 100, "seperrate": 10}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == grouped(counts)


def test_halves_that_fill_several_buckets(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", 7)
    counts = {f"same{a}{b}{c}end": 5 + len(a + b) for a in "abcdef" for b in "abcdef" for c in "ab"}
    got = spelling.near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert sorted(tuple(r) for r in got) == sorted((w, v, counts[v]) for w in counts for v in counts if one_edit(w, v))


def test_words_counted_over_all_texts(spark):
    texts = [None, "", "12 34", "Größe GrÖße under_score UNDER-score", "Harbour, harbour; HARBOUR", "x" * 300_000] * 3
    rows = [(k, t, "a", 1) for k, t in enumerate(texts)]
    got = {tuple(r) for r in spelling.count_words(spark.createDataFrame(rows, "id long, text string, word string, n int"),
                                                  min_letters=5, min_count=3).collect()}
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    assert got == {(w, n) for w, n in runs.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
