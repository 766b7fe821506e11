"""From raw documents to a sharded training mix.

    import corpus_pipeline
    shards = corpus_pipeline.run(spark, "s3a://bucket/tables")

Every stage works on what the one before it kept, stored as Parquet in the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.llm.decontamination import without_benchmark
from zonemetrics.llm.jaccard_join import without_near_copies
from zonemetrics.llm.mixing import mixed_documents
from zonemetrics.llm.queries import MIX_SHARE, SHARDS, SOURCE_WEIGHTS, TOXIC_SCORE
from zonemetrics.llm.sharding import with_shards
from zonemetrics.llm.toxicity import learn_toxicity, without_toxic
from zonemetrics.session import written
from zonemetrics.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the labelled examples don't show to be toxic."""
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return without_toxic(docs, model, TOXIC_SCORE)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return without_near_copies(docs, shingle_words=5, percent=80)


def remove_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources; documents taken twice come twice, and those taken in part are cut."""
    return mixed_documents(docs, SOURCE_WEIGHTS, MIX_SHARE).withColumn("n_chars", F.char_length("text").cast("long"))


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the number of their output shard."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_near_copy),
    ("benchmark decontamination", remove_benchmark),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, applied to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
