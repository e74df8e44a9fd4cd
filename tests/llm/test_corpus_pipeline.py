"""Stages of the corpus pipeline on small tables with nulls, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, word string, possible string"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Made-up documents; the insults in them are invented words."""
    folder = tmp_path_factory.mktemp("corpus")
    prose = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(60)]
    texts = {i: f"{t}. you are a {'grumbok' if i % 2 else 'person'}." for i, t in enumerate(prose)}
    spark.createDataFrame([(i, i % 2) for i in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose[4][:70]), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [*texts.items(), (100, texts[2]), (101, texts[2] + " end"), (None, texts[6]), (8, texts[8]), (102, None), (103, ""), (None, None)]
    documents = spark.createDataFrame([(i, t, "a", "clash", "clash") for i, t in rows], SCHEMA)
    documents.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, documents, data_dir):
    kept = corpus_pipeline.drop_toxic(spark, documents, data_dir)
    assert kept.columns == documents.columns
    assert ids(kept) == sorted([*range(0, 60, 2), 8, 100, 101, 102, 103]) + [None, None]


def test_one_of_each_group_stays(spark, documents, data_dir):
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents, data_dir)
    assert kept.columns == documents.columns
    assert ids(kept) == [*range(60), 102, 103, None, None]


def test_contaminated_documents_go(spark, documents, data_dir):
    doubled = documents.unionByName(documents.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    kept = corpus_pipeline.drop_contaminated(spark, doubled, data_dir)
    assert kept.columns == documents.columns
    assert ids(kept) == [i for i in ids(documents) if i != 4]


def test_stages_keep_empty_tables_empty(spark, documents, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.where("false"), data_dir).count() == 0


def test_whole_run(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert set(result.columns) == {"doc_id", "text", "source", "word", "possible", "shard"}
    found = {r.doc_id for r in result.collect()}
    assert found <= {*range(0, 60, 2), 102, 103, None} - {4} and len(found) > 10
