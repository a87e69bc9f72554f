import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pointcluster.sources.tables import load_table


def test_stages_on_a_small_corpus(spark, data_dir):
    docs = load_table(spark, f"{data_dir}/sf0.001", "documents")
    columns, kept = docs.columns, docs.count()
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert result.columns == [*columns, "token_ids", "decoded_text"]
    ids = [r["doc_id"] for r in result.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and kept * 0.7 < len(ids) < kept


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A corpus made up for the test: clean texts in two languages, copies, a shared passage and a test item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = random.Random(2)
    english = "the of and river house walk with green from stone they bring water night".split()
    german = "der und die haus fluss gehen mit grün vom stein sie bringen wasser nacht".split()
    def text(words, n=120):
        return " ".join(rng.choices(words, k=n))
    rows = [(i, text((english, german)[i % 2]), ("en", "de")[i % 2]) for i in range(100)]
    passage, item = text(english, 60), text(english, 30)
    rows += [(200, rows[0][1], "en"), (201, text(english) + "\n" + passage, "en"), (202, text(english) + "\n" + passage, "en"),
             (203, text(english) + " " + item + " " + text(english), "en"), (204, None, None), (205, "", "en"), (206, "12 34", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, passage


def test_decisions_take_effect(spark, tables):
    folder, passage = tables
    rows = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {*range(100), 201, 202}
    assert passage in rows[201] and passage not in rows[202]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, data_dir, name, stage):
    folder = f"{data_dir}/odd"
    docs = load_table(spark, folder, "documents")
    clashing = {c: F.lit("theirs") for c in ("id", "key", "code", "component_id", "lang_pred", "lang_score", "leaks",
                                             "gone", "part", "row", "shard", "token_ids", "lines_removed")}
    odd = docs.withColumns(clashing).union(docs.withColumns(clashing).limit(5))
    result = stage(spark, odd, folder)
    if name == "tokenisation":
        assert {*odd.columns, "decoded_text"} == {*result.columns} and result.count() == odd.count()
    else:
        assert result.columns == odd.columns and 0 < result.count() <= odd.count()
        assert {r["key"] for r in result.select("key").distinct().collect()} == {"theirs"}
    assert stage(spark, odd.limit(0), folder).count() == 0
