"""Stages that choose documents. All texts are made up for the tests."""

import random

import pytest

tasks = pytest.importorskip("seaframe.llm.tasks")
pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def some_text(seed, words=40):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(500)}" for _ in range(words))


def kept_by(stage, spark, tmp_root, texts, items=()):
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_root}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in texts], COLUMNS)
    out = stage(spark, docs, tmp_root)
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_one_near_copy_stays_and_repeated_ids_lose_nothing(spark, tmp_root):
    a, b, c = some_text(1), some_text(2), some_text(3)
    near = a.rsplit(" ", 1)[0] + " changed"
    texts = [(1, a), (7, a), (7, b), (8, near), (None, c), (None, some_text(4)), (9, None), (10, ""), (11, ""), (12, b)]
    assert kept_by(pipeline.one_of_each, spark, tmp_root, texts) == sorted(
        [(1, a), (7, b), (None, c), (None, some_text(4)), (9, None), (10, ""), (11, "")], key=str)
    assert pipeline.one_of_each(spark, spark.createDataFrame([], COLUMNS), tmp_root).count() == 0


def test_documents_with_benchmark_passages_go(spark, tmp_root):
    item, short = some_text(5, 30), "six words are enough for this"
    leak = f"{some_text(6)} {item.upper()} {some_text(7)}"
    texts = [(1, leak), (1, some_text(8)), (None, f"Well: {short}."), (None, some_text(9)), (3, None), (4, "")]
    assert kept_by(pipeline.without_benchmarks, spark, tmp_root, texts, [(1, item), (2, short), (3, None), (4, "")]) == \
        sorted([(1, some_text(8)), (None, some_text(9)), (3, None), (4, "")], key=str)


def test_documents_that_no_name_can_mean_are_not_shuffled(spark, tmp_root):
    docs = spark.createDataFrame([(i, some_text(i), None, "s", 0) for i in range(50)], COLUMNS)
    names = docs.where("doc_id < 5").select(pipeline._document().alias("_document"))
    single, others = pipeline._suspects(docs, names)
    assert "Exchange" not in single._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"] for r in others.collect()} >= set(range(5)) and single.count() + others.count() == 50
    assert single.count() >= 40


def test_a_text_is_sent_to_the_models_once(spark):
    docs = spark.createDataFrame([(1, some_text(1), None, "s", 0)], COLUMNS)
    rows, name = tasks.once_with_text(pipeline._with_text(docs), ["row", "text"], "text")
    assert name == "text" and rows.columns == ["row", "text"]
    assert rows.schema["row"].dataType.names == ["doc_id", "lang", "source", "n_chars"]
    assert rows.select(*pipeline._whole(docs)).collect() == docs.collect()


def test_lowering_texts_takes_little_memory_beside_their_batch():
    pa = pytest.importorskip("pyarrow")
    batch = pa.RecordBatch.from_arrays([pa.array(["Some Words " * 1_000] * 2_000)], ["text"])
    before, most, seen = pa.total_allocated_bytes(), 0, 0
    for _, texts in tasks.text_chunks([batch], lower=True):
        most, seen = max(most, pa.total_allocated_bytes() - before), seen + len(texts)
        assert texts[0].startswith(b"some words")
    assert seen == 2_000 and most < 2_000_000


def test_stages_send_few_documents_at_once(spark, tmp_root):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for given, used in ((10_000, 1_000), (0, 1_000), (50, 50)):
            spark.conf.set(setting, given)
            pipeline._few_at_once(lambda spark, docs, sf_dir: docs)(spark, None, tmp_root)
            assert int(spark.conf.get(setting)) == used
    finally:
        spark.conf.set(setting, before)
