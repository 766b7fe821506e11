"""The whole pipeline over the small tables: what each stage must have removed is gone."""

import corpus_pipeline
from odd_rows import odd_documents
from pyspark.sql import functions as F


def test_pipeline(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    shards = corpus_pipeline.run(spark, small_tables)
    assert shards.columns == [*docs.columns, "shard"]
    rows = shards.collect()
    assert {r.shard for r in rows} == set(range(8))
    ids = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in rows} <= ids
    items = [r.text for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()]
    assert not any(item in r.text for r in rows for item in items)


def test_stages_keep_columns(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(40)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_tables).dtypes == docs.dtypes


def test_stages_take_columns_of_any_name_and_odd_rows(spark, small_tables):
    """Made-up rows: nulls, empty texts, repeated rows, and columns named like those that stages add themselves."""
    names = ["score", "evidence", "_text", "_key", "key", "row", "own", "cuts", "size", "wordless"]
    docs = odd_documents(spark).drop("shard", "size")
    for name in names:
        docs = docs.withColumn(name, F.lit(name))
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            found = stage(spark, rows, small_tables)
            assert found.drop("shard").columns == docs.columns
            assert all(r[name] == name for r in found.collect() for name in names)
