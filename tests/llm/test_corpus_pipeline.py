"""The corpus pipeline on the smallest tables and, stage by stage, on odd rows made up for the test."""

import random

import corpus_pipeline
from corpus_pipeline import drop_leaks, keep_distinct
from starloom.sources import read_table


def test_pipeline_keeps_clean_documents_only(spark, tiny_dir):
    result = corpus_pipeline.run(spark, tiny_dir)
    documents = read_table(spark, tiny_dir, "documents")
    assert 0 < result.count() < documents.count()
    assert set(result.columns) == {*documents.columns, "token_ids", "n_tokens"}
    assert result.filter("n_tokens <> size(token_ids)").count() == 0


def test_stages_take_odd_rows_and_clashing_columns(spark, tiny_dir):
    long_text = " ".join(f"word{i}" for i in range(40))
    texts = [None, "", "12 34", long_text, long_text + " more", "password = 'abcdefgh12345678'", "An ordinary text."]
    rows = [(None if i == 3 else 7, text, "en", "s", None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").selectExpr(
        "*", "'kept' AS row", "'kept' AS spans", "'kept' AS language")
    expected = {"language_id": texts[3:], "near_duplicates": [texts[3], *texts[5:]], "decontamination": [texts[3], *texts[5:]],
                "secret_scan": [texts[3], "[secret]'", texts[6]], "sentencepiece": [texts[3], "[secret]'", texts[6]]}
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), tiny_dir)
        docs = stage(spark, docs, tiny_dir)
        assert empty.count() == 0 and empty.columns == docs.columns
        assert sorted(row.text for row in docs.collect()) == sorted(expected[name])
        assert docs.filter("row = 'kept' AND spans = 'kept' AND language = 'kept'").count() == len(expected[name])


def test_rows_without_or_with_a_shared_id(spark, tmp_path):
    rng = random.Random(4)
    leak, one, two = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(60)) for _ in range(3))
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, leak), (7, one), (7, two), (8, two)], "doc_id bigint, text string")
    clean = drop_leaks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([one, two, two])
    assert sorted(r.text for r in keep_distinct(spark, docs, str(tmp_path)).collect()) == sorted([leak, one, two])
