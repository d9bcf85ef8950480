"""The operators of this package applied to whole stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import (byte_bpe, collision_search, exact_dedup, filter_audit, jaccard_join, packing, quality,
                           repeated_passages, token_counts, token_files, toxicity, vector_search)
from clicklens.session import fresh_dir
from clicklens.sources.tables import read_table


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, root, "documents")))
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as a token folder and describe each document in it."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_folder(read_table(spark, root, "documents"), path)
    return token_files.read_token_folder(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.packed_pieces(read_table(spark, root, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, flagging those over the context limit."""
    return token_counts.token_counts(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a classifier that learns from two thirds
    of the labels; ``held_out`` marks the documents of the other third."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs.join(labels.hint("merge"), "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "toxic")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from co-trained views of text and metadata."""
    docs = read_table(spark, root, "documents")
    model = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.score(docs, model)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best neighbours of every twentieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return vector_search.top_k_neighbours(vectors, F.col("vec_id") % 20 == 0)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"))


def repeated_passage_spans(spark: SparkSession, root: str) -> DataFrame:
    """Passages of each document that an earlier document has too."""
    return repeated_passages.repeated_passages(read_table(spark, root, "documents"))


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return collision_search.near_neighbours(vectors, F.col("vec_id") % 20 == 0)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each corpus filter removes in every order of the filters."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return filter_audit.filter_interactions(read_table(spark, root, "documents"), labels)
