"""Every stage on rows whose ids are missing or repeated."""

import numpy as np

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, lang string, n_chars long"
ENGLISH, GERMAN = "the dog and the cat sat on the old mat by the door ", "der hund und die katze sitzen auf der alten matte "


def run(stage, spark, rows, folder=""):
    docs = spark.createDataFrame([(i, t, s, lang, len(t)) for i, t, s, lang in rows], COLUMNS)
    return sorted(((r.doc_id, r.text, r.lang) for r in stage(spark, docs, str(folder)).collect()), key=str)


def test_languages_of_single_rows(spark):
    labelled = [(k, text * 8, "s", lang) for k in range(20) for text, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    odd = [(i, text, "s", None) for i in (None, 50) for text in (ENGLISH, GERMAN, "123 ...")]
    found = run(corpus_pipeline.keep_readable, spark, labelled + odd)
    assert [f for f in found if f[0] in (None, 50)] == sorted(
        ((i, text, lang) for i in (None, 50) for text, lang in ((ENGLISH, "en"), (GERMAN, "de"))), key=str)


def test_one_near_duplicate_stays(spark):
    draw = np.random.default_rng(1)
    one, two, three = (" ".join(f"w{k}" for k in draw.integers(0, 500, 60)) for _ in range(3))
    rows = [(None, one, "s", "en"), (None, one, "s", "en"), (7, two, "s", "en"), (7, two, "s", "en"), (None, two, "s", "en"),
            (7, three, "s", "en")]
    assert run(corpus_pipeline.drop_near_duplicates, spark, rows) == sorted(
        [(None, one, "en"), (7, two, "en"), (7, three, "en")], key=str)


def test_only_rows_with_questions_go(spark, tmp_path):
    question = "How many apples are left in the basket after lunch"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, text, "s", "en") for i in (None, 7) for text in (question, ENGLISH)]
    assert run(corpus_pipeline.drop_benchmark_leaks, spark, rows, tmp_path) == sorted(
        [(None, ENGLISH, "en"), (7, ENGLISH, "en")], key=str)


def test_secrets_of_single_rows(spark):
    # The credential is made up for the test.
    texts = ["token = q7w8e9r0t1y2", "a longer text with token = q7w8e9r0t1y2"]
    rows = [(i, text, "s", "en") for i in (None, 7) for text in texts]
    assert run(corpus_pipeline.redact_secrets, spark, rows) == sorted(
        ((i, text.replace("q7w8e9r0t1y2", "[secret]"), "en") for i in (None, 7) for text in texts), key=str)


def test_whole_run_on_odd_documents(spark, tmp_path):
    draw = np.random.default_rng(4)
    own = [" ".join(f"{w}{draw.integers(99)}" for w in (text * 6).split()) for text in (ENGLISH, GERMAN) for _ in range(8)]
    texts = [*own, own[0], None, "", "½ ② 3", "How many apples are left in the basket after lunch", ENGLISH * 3_000]
    rows = [(k if k % 7 else None, t, "s", "de" if 8 <= k < 16 else "en", 1, 0.5, k, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS + ", score double, row_number long, lang_pred string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[-2])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        kept = corpus_pipeline.saved(kept, "stage")
    assert sorted(r.row_number for r in kept.collect()) == [*range(1, 16), *([0] if rows[16][0] is None else [16]), 21]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
