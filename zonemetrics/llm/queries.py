"""The operators applied to the ``documents`` table of a tables folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonemetrics.llm.byte_pairs import decode_ids, encode_texts
from zonemetrics.llm.centroid_clusters import cluster_vectors
from zonemetrics.llm.decontamination import benchmark_overlaps
from zonemetrics.llm.exact_dedup import exact_duplicates
from zonemetrics.llm.fill_in_middle import fill_in_middle, restored_text
from zonemetrics.llm.jaccard_join import jaccard_components
from zonemetrics.llm.language_id import learn_languages, predict_language
from zonemetrics.llm.license_scan import license_spans
from zonemetrics.llm.line_dedup import without_repeated_lines
from zonemetrics.llm.mixing import mixed_sizes
from zonemetrics.llm.sharding import shard_slots
from zonemetrics.llm.token_files import read_token_files, write_token_files
from zonemetrics.llm.toxicity import learn_toxicity, score_toxicity
from zonemetrics.session import scratch_folder
from zonemetrics.sources.tables import read_table

SHARDS = 8
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
TOXIC_SCORE = 0.7
#: Divides a text into the pieces that byte pairs are merged in.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def _held_out() -> Column:
    """A third of the ids, which models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links of at least 90% equal three-word shingles."""
    return jaccard_components(_documents(spark, tables_dir), shingle_words=3, percent=90)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of those equal but for white space."""
    return exact_duplicates(_documents(spark, tables_dir))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents and where they stand."""
    return license_spans(_documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language."""
    docs = _documents(spark, tables_dir)
    return predict_language(docs, learn_languages(docs.where(~_held_out())), ["doc_id", _held_out().alias("held_out")])


def texts_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return without_repeated_lines(_documents(spark, tables_dir))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, with the labelled documents nearest to it."""
    docs = _documents(spark, tables_dir)
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~_held_out()))
    scored = score_toxicity(docs, model, ["doc_id", _held_out().alias("held_out")])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or nearly so."""
    return benchmark_overlaps(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight contiguous shards of nearly equal bytes."""
    placed = shard_slots(_documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of half as much again as the corpus takes of every document."""
    return mixed_sizes(_documents(spark, tables_dir), SOURCE_WEIGHTS, MIX_SHARE)


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the token files."""
    path = scratch_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(_documents(spark, tables_dir), path, tokenizer, end_id=1, by_words=True)
    tokens = read_token_files(spark, path)
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster of 40, its squared distance to the centroid, and the centroid's checksum."""
    assigned, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    centroids = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.col("total_inertia").alias("inertia"), digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and checksum of every document in fill-in-the-middle order, and of the text restored from it."""
    found = fill_in_middle(_documents(spark, tables_dir))
    restored = restored_text(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's byte-pair ids, and the checksum of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(_documents(spark, tables_dir), ranks, PIECES), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
