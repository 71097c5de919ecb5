"""The filter audit against a plain simulation of every order on small rows, odd ones included."""

import re
from itertools import permutations

from strata.llm import filter_audit

DOCS = "doc_id long, text string, source string, n long, failed int, hash long"
LONG = " ".join(f"word{k}" for k in range(60))
TEXTS = [(5, LONG), (3, LONG), (9, LONG), (4, None), (6, ""), (7, "SHOUT $1"), (8, "SHOUT $1"), (10, LONG + " #tag"),
         (11, " ".join(["again"] * 80)), (12, LONG.upper()), (None, LONG), (None, LONG), (13, "é" * 30), (14, f" {LONG} \x0b"),
         (15, "word" * 50_000), (3, "another text of a repeated id"), (5, LONG), (16, LONG.upper())]


def simulate(rows, labels):
    """Apply the filters one after the other, for every order."""
    def failed(k):
        i, text, _ = rows[k]
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        out = {"A"} if len(words) < 50 else set()
        out |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
        out |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else set()
        out |= {"D"} if re.search("[#$%&*|]", text) else set()
        return out | ({"E"} if i is not None and any(t == text and j is not None and j < i for j, t, _ in rows) else set())

    fails = [failed(k) for k in range(len(rows))]
    out = {}
    for part in {p for _, _, p in rows}:
        mine = [k for k, r in enumerate(rows) if r[2] == part]
        by_filter = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(mine)
            for step, x in enumerate(order, 1):
                gone = {k for k in left if x in fails[k]}
                lost = [sum(labels.get(rows[k][0], (0, 0))[q] for k in gone) for q in (0, 1)]
                redundant = sum(x in fails[k] for k in mine) - len(gone)
                left -= gone
                by_filter[x] += len(gone)
                out[part, order, step] = [len(left), len(gone), redundant, sum(fails[k] == {x} for k in mine), *lost]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(by_filter[order[step - 1]])
    return out


def test_every_order_as_simulated(spark):
    docs = [(i, t, None if k % 5 == 0 else f"s{k % 2}", 7, 3, 1) for k, (i, t) in enumerate(TEXTS)]
    labels = [(5, 1, 0), (5, 1, 0), (8, 0, 1), (9, 1, 1), (12, None, 1), (None, 1, 1), (77, 1, 1)]
    got = filter_audit.audit_orders(filter_audit.failing_filters(spark.createDataFrame(docs, DOCS)),
                                    spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    known = {i: (int(q == 1), int(t == 1)) for i, q, t in labels if i is not None}
    want = simulate([(i, t or "", s or "") for i, t, s, *_ in docs], known)
    assert len(got) == len(want) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == want


def test_no_documents(spark):
    empty = filter_audit.failing_filters(spark.createDataFrame([], DOCS))
    assert filter_audit.audit_orders(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
