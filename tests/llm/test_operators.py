"""Each corpus operator against a plain computation on small rows, odd ones included."""

import base64
import hashlib
import os
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions

from strata.llm import (decontamination, fingerprints, language, licences, packing, quality, repeats, secrets, simhash,
                        warc)
from strata.llm.tables import among_smallest

DOCS = "doc_id long, text string, source string, lang string, n_chars long, id long, part long, print string"
WORDS = [f"word{k}" for k in range(400)]


def documents(spark, texts):
    """Rows with columns whose names clash with those that operators use inside."""
    rows = [(i, t, f"s{k % 4}", "en", len(t or ""), 0, 0, "x") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two words"), (6, "..."), (7, " ".join(WORDS * 30)), (8, "é" * 50)]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "u1", "a\r\n\r\nb"), (2, "u2", "same"), (3, "u3", "same"), (4, None, None), (5, "u5", ""),
             (None, "u6", "no id"), (7, "u7", "é\n"), (7, "u7", "é\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc.page_records(table)
    warc.write_archives(records, warc.resolve_revisits(records), str(tmp_path / "a"), "2025-01-01T00:00:00Z")
    found = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert len(found) == len(pages)
    for r in found:
        body = next(h for i, _, h in pages if i == r.id) or ""
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        assert r.payload_bytes == len(body.encode())
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == body.encode()
    assert {r.id: r.refers_to for r in found if r.refers_to} == {2: 3, 4: 5}


def test_short_payloads_all_stay_responses(spark):
    records = warc.page_records(spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string"))
    assert [r.refers_to for r in warc.resolve_revisits(records, min_bytes=3).collect()] == [None, None]


def test_licence_notices(spark):
    docs = documents(spark, [*ODD, (9, "some text\nReleased under the MIT License.\nmore text"), (10, "the license of the park")])
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(docs).collect()}
    assert found == {(9, 1, "MIT")}


def test_wrapped_licence_notices(spark):
    longest = {family: max(texts, key=len) for family, texts in licences.NOTICES.items()}
    texts = [(k, "\n".join(["/*", " * A short program.", " *", *(f" * {line}" for line in textwrap.wrap(notice, width)), " */",
                            "int main() {", "}"]))
             for k, (notice, width) in enumerate((n, w) for n in longest.values() for w in (25, 70))]
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licences.find_licences(documents(spark, texts)).collect())
    assert found == [(k, 3, family) for k, family in enumerate(f for f in longest for _ in range(2))]


def test_related_licences_and_other_wordings(spark):
    texts = {
        "This is free under the GNU General Public License, version 2.": "GPL-2.0",
        "Covered by the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "Licensed under the Apache License, Version 1.1.": "Apache-1.1", "Licensed under CC BY-ND 4.0.": "CC-BY-ND",
        "You may use this code under the terms of the MIT licence.": "MIT",
        "Feel free to share our library, the MIT licence applies to it": "MIT",
        "The files in this folder come with the Apache License 2.0": "Apache-2.0",
        "Licensed under the Apache License, Version 7.3.": None, "Released under the Bakery License.": None,
        "He showed his driving licence to the officer.": None,
        "\n".join(WORDS * 20) + "\nReleased under the MIT License.": "MIT"}
    found = {r.doc_id: r.family for r in licences.find_licences(documents(spark, list(enumerate(texts)))).collect()}
    assert [found.get(k) for k in range(len(texts))] == list(texts.values())


def test_templates_have_a_telling_word():
    every = [*licences.all_names().values(), *licences.NOTICES.values()]
    assert all(re.search(licences._TELLING.replace(r"\p{L}", "a-z"), text) for texts in every for text in texts)


def test_quality_learns_from_pairs(spark):
    texts = [(k, " ".join(WORDS[k % 50:k % 50 + 60]) if k % 2 else "!!! $$$ ### " * 30) for k in range(200)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    found = quality.rank_documents(documents(spark, texts), labels).collect()
    assert all(r.predicted == r.doc_id % 2 for r in found) and any(r.held_out for r in found)
    odd = quality.rank_documents(documents(spark, ODD), labels.limit(0)).collect()
    assert len(odd) == len(ODD) and {r.score for r in odd} == {0.5}


def test_every_labelled_document_trains_the_quality_model(spark):
    rows = [(k, [float(k)], k >= 7) for k in range(1_000)]
    known = spark.createDataFrame(rows, "doc_id long, measures array<double>, good boolean")
    groups = quality.meeting_groups(known, 993, 7, group_rows=100).collect()
    assert sorted(m[0] for g in groups for m in g.good) == list(range(7, 1_000))
    assert len(groups) == 10 and all(sorted(m[0] for m in g.bad) == list(range(7)) for g in groups)


def test_secrets_and_owners(spark):
    # All credentials here are made up for the test.
    live, example = "q7w8e9r0t1y2", "changeme12345"
    texts = [(1, f"token = {live} end"), (2, f"see {live} alone"), *[(k, f"password: {example}") for k in range(3, 9)],
             (9, None), (10, "AKIA" + "A1" * 8 + " " + "0af" * 12)]
    docs = documents(spark, texts)
    found = secrets.find_secrets(docs)
    spans = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in found.collect()}
    assert spans[1] == [("assign", 0, 8 + len(live), True)]
    assert spans[2] == [("bare", 4, 4 + len(live), True)]
    assert spans[3] == [("assign", 0, 10 + len(example), False)] and spans[9] == []
    assert [s[0] for s in spans[10]] == ["access", "hex"]
    clean = {r.doc_id: (r.text, r.n_chars) for r in secrets.redact(docs, found).collect()}
    assert clean[1] == ("token = [secret] end", 20) and clean[2] == ("see [secret] alone", 18)
    assert clean[3][0] == f"password: {example}" and clean[9] == (None, 0)


def test_secrets_in_other_surroundings(spark):
    # All credentials here are made up for the test.
    live, plain, example = "q7w8e9r0t1y2", "correcthorsebattery", "changeme12345"
    texts = [(0, f"token = {live}"), (1, f"see {live}."), (4, f"password: {plain}"), (5, f"it was {plain}, he said"),
             (2, f"DB_PASS={live}"), (3, f"/a/{live}/b"), (6, f"secret={example}"),
             (7, f"secret={example}."), (10, f"secret={example}-"), (12, "somethingelse entirely different")]
    docs = documents(spark, texts)
    found = secrets.find_secrets(docs)
    clean = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert [clean[k] for k in range(6)] == ["token = [secret]", "see [secret].", "DB_PASS=[secret]", "/a/[secret]/b",
                                            "password: [secret]", "it was [secret], he said"]
    assert [clean[k] for k in (6, 7, 10, 12)] == [t for k, t in texts if k > 5]


def test_spot_signatures(spark):
    texts = [*ODD, (9, "the cat sat on the mat and the dog ran to the big house"), (10, "the cat sat on the mat")]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, texts)).collect()}
    order = sorted(texts, reverse=True, key=lambda t: t[0])
    assert len(found) == len(texts)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        assert found[i].edited == text[:len(text) - cut] + after[:cut]
        assert found[i].near_next == fingerprints.likeness(fingerprints.spots(text), fingerprints.spots(after))
    assert found[1].fingerprint == found[2].fingerprint == ""


def test_similar_texts_anywhere(spark):
    """Random texts and edits of them, against a direct comparison of all pairs."""
    draw = np.random.default_rng(7)
    words = ["the", "of", "and", *(f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(90))]
    texts = [(k, " ".join(draw.choice(words, draw.integers(20, 200), p=[.1] * 3 + [.7 / 90] * 90))) for k in range(30)]
    texts += [(100 - k, t[:len(t) * (k % 5 + 5) // 10]) for k, t in texts] + [(200, None), (201, ""), (202, texts[0][1])]
    found = {r.doc_id: r.representative_id for r in fingerprints.find_similar(documents(spark, texts)).collect()}
    sets = {i: fingerprints.spots(t or "") for i, t in texts}
    smallest = {i: i for i in sets}
    near = [(i, j) for i in sets for j in sets if fingerprints.likeness(sets[i], sets[j]) >= fingerprints.MIN_LIKENESS]
    for _ in sets:
        for i, j in near:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    assert found == smallest and len(set(smallest.values())) < 50


def test_cross_parsing_counts_longest_matches():
    sample, text = b"the cat sat on the mat", b"that cat on the xat"
    moves = language.suffix_automaton(sample)
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size <= len(text) and text[at:at + size] in sample:
            size += 1
        at, phrases = at + max(size - 1, 1), phrases + 1
    assert language.CrossParser({"en": sample}).phrases([text, b""]).tolist() == [[phrases], [0]]
    assert len(moves) <= 2 * len(sample)


def test_language_of_odd_texts(spark):
    parser = language.CrossParser({"de": b"der hund und die katze", "en": b"the dog and the cat"})
    texts = [*ODD, (9, "the cat and the dog"), (10, "die katze und der hund")]
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(documents(spark, texts), parser).collect()}
    assert [found[k] for k in (1, 2, 3, 6, 9, 10)] == ["und"] * 4 + ["en", "de"]


def test_marks_that_are_no_letters():
    assert [language.has_letter(t) for t in ("½ ③ ²", None, "", "12_", "½ é", "字")] == [False] * 4 + [True] * 2


def test_languages_with_short_texts_only(spark):
    stock = {"en": "the dog and the cat sat on the old mat by the door ", "ja": "犬と猫が古い敷物の上に座っている"}
    rows = [(k, stock["en"] * 8 if k % 2 else stock["ja"][k % 5:k % 5 + 9], "s", "en" if k % 2 else "ja", 0, 0, 0, "x")
            for k in range(80)]
    found = language.document_languages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id % 2, r.lang_pred) for r in found} == {(0, "ja"), (1, "en")}


def test_reworded_questions(spark):
    items = spark.createDataFrame([(1, "How far does Anna run if Anna runs 5 km on 3 days each week"), (2, None)],
                                  "item_id long, text string")
    texts = [*ODD, (9, "So: how far does Bert run if Bert runs 12 km on 4 days each week?"),
             (10, "How far does Bert run if Carl runs 12 km on 4 days each week"), (11, "How far is it to the sea from here")]
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(9, 1)]


def test_renamed_questions_in_any_script(spark):
    question = "On Monday Łukasz gave 12 apples to Жанна and then Łukasz ate 3 of them with Жанна at home"
    copy = question.replace("Łukasz", "Żaneta").replace("Жанна", "Игорь").replace("12", "40")
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [r.doc_id for r in decontamination.find_leaks(documents(spark, [(5, copy), *ODD]), items).collect() if r.doc_id == 5]


def test_copies_beside_inconsistent_matches(spark):
    run = "How far does Anna run if Anna runs 5 km on 3 days each week"
    median = "Find the median of 4, 4, 7, 9, 12, 15 and write it down"
    items = spark.createDataFrame([(1, run), (2, median)], "item_id long, text string")
    mixed = "how far does Bert run if Carl runs 12 km on 4 days each week"
    texts = [(1, f"{run}. And {mixed}"), (2, median), (3, f"And {mixed}. Then {mixed}"),
             (4, median.replace("4, 4", "5, 6"))]
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.share, r.changed_slots) for r in found} == {(1, 1, 1.0, 0), (2, 2, 1.0, 0)}


def test_names_that_open_sentences(spark):
    tom = "Tom has 3 apples. Tom buys 5 more. Tom eats 2. How many apples does Tom have?"
    items = spark.createDataFrame([(1, tom), (2, "What is the capital of France?"), (3, "The Old Man And The Sea")],
                                  "item_id long, text string")
    texts = [(1, tom.replace("Tom", "Anna")), (2, tom.replace("Tom buys", "Anna buys").replace("Tom eats", "Carl eats")), (3, "Berlin is the capital of Germany"),
             (4, "Some Other Words In Big Letters"), (5, tom.lower().replace("tom", "Tom"))]
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.changed_slots) for r in found} == {(1, 1, 1), (5, 1, 0)}


def test_questions_under_five_words(spark):
    items = spark.createDataFrame([(1, "What is photosynthesis?"), (2, "What is 5 + 7?"), (3, "Why? Explain it."), (4, "Yes"),
                                   (5, ""), (6, "?")], "item_id long, text string")
    texts = [*ODD, (9, "The quiz began. What is photosynthesis? Nobody knew."), (10, "He asked: what is photosynthesis"),
             (11, "They know what is photosynthesis in a leaf and what is not"), (12, "Tell me. What is 12 + 30?\nThanks"),
             (13, "But why? Explain it. Now"), (14, "Why? Explain it. Now"), (15, 'She said "yes" to all')]
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.changed_slots) for r in found} == {
        (9, 1, 0), (10, 1, 0), (12, 2, 2), (14, 3, 0), (15, 4, 0)}


def test_repeated_passages(spark):
    shared = WORDS[:55]
    texts = [*ODD[:6], (10, " ".join(["a", *shared, "b"])), (11, " ".join(["c", *shared, "d"])), (12, " ".join(WORDS[5:54]))]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.keep_first_passages(documents(spark, texts)).collect()}
    assert found[10][1] == 0 and found[11] == (57, 55, "c d") and found[12][1] == 0 and found[1] == (0, 0, "")


def test_repeated_passages_wherever_they_begin(spark):
    """Random texts made up of shared stretches, against a direct comparison of all windows."""
    draw, window = np.random.default_rng(3), 7
    stock = [draw.choice(WORDS[:30], 25).tolist() for _ in range(6)]
    texts = []
    for doc in draw.permutation(60).tolist():
        words = draw.choice(WORDS, draw.integers(0, 9)).tolist()
        for k in draw.integers(0, 6, 3):
            begin, size = draw.integers(0, 12, 2)
            words += stock[k][begin:begin + size] + draw.choice(WORDS, draw.integers(0, 5)).tolist()
        texts.append((doc, " ".join(words)))
    first, expected = {}, {}
    for doc, text in sorted(texts):
        words = text.split()
        late = set()
        for k in range(len(words) - window + 1):
            if first.setdefault(tuple(words[k:k + window]), doc) < doc:
                late.update(range(k, k + window))
        expected[doc] = " ".join(w for k, w in enumerate(words) if k not in late)
    found = repeats.keep_first_passages(documents(spark, texts), window=window).collect()
    assert {r.doc_id: r.kept for r in found} == expected
    assert sum(r.n_removed for r in found) > 100


def test_packing_keeps_every_id(spark):
    docs = documents(spark, ODD)
    path = packing.tokenizer_path()
    pieces = packing.pack_documents(docs, path).toPandas()
    whole = packing._WordIds(path)
    for i, text in ODD:
        mine = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == whole.tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (group.offset + group.length).tolist()[:-1] == group.offset.tolist()[1:]
        total = int(group.length.sum())
        assert total <= packing.CAPACITY and total & (total - 1) == 0


def test_simhash_components(spark):
    draw = np.random.default_rng(5)
    texts = [(k, " ".join(draw.choice(WORDS, 60))) for k in range(20)]
    texts += [(100 + k, t + " tail") for k, t in texts[:8]] + [(50, None), (51, ""), (7, texts[7][1])]
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = [(r.doc_id, r.print & (1 << 64) - 1, r.component_id) for r in found]
    smallest = {i: i for i, _, _ in prints}
    for _ in prints:
        for i, a, _ in prints:
            for j, b, _ in prints:
                if (a ^ b).bit_count() <= 3:
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    assert len(found) == len(texts) and all(smallest[i] == c for i, _, c in prints)


@pytest.mark.parametrize("run", [
    lambda d, b: simhash.near_duplicates(d), lambda d, b: repeats.keep_first_passages(d),
    lambda d, b: secrets.find_secrets(d), lambda d, b: fingerprints.compare_with_edits(d),
    lambda d, b: language.document_languages(d), lambda d, b: decontamination.find_leaks(d, b),
    lambda d, b: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda d, b: licences.find_licences(d)])
def test_empty_tables(spark, run):
    empty = documents(spark, ODD).limit(0)
    assert run(empty, empty.select("text").selectExpr("1L AS item_id", "text")).count() == 0


def test_filtered_draws_keep_the_smallest_hashes(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS draw")
    few = rows.where(among_smallest(rows.draw, 100, functions.lit(20_000)))
    assert [r.id for r in few.orderBy("draw").limit(100).collect()] == [r.id for r in rows.orderBy("draw").limit(100).collect()]
    assert few.count() < 500 and rows.where(among_smallest(rows.draw, 7_000, functions.lit(20_000))).count() == 20_000


def test_languages_of_documents_without_ids(spark):
    stock = {"en": "the dog and the cat sat on the old mat by the door ", "de": "der hund und die katze lagen auf der alten matte "}
    rows = [(None, stock[lang] * 8 + WORDS[k], "s", lang, 0, 0, 0, "x") for k in range(300) for lang in stock]
    found = language.document_languages(spark.createDataFrame(rows, DOCS)).groupBy("lang_pred").count().collect()
    assert {(r.lang_pred, r["count"]) for r in found} == {("en", 300), ("de", 300)}
