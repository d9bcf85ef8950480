"""From raw documents to packed training sequences, stage by stage.

Each stage takes all that its predecessor kept, and all but the last return
the columns of ``documents``. Rows without a ``doc_id`` pass the stages that
compare documents, since they can't be told apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm import exact_dedup, jaccard_join, packing, repeated_passages, toxicity
from clicklens.llm.storage import stored
from clicklens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a classifier fitted on ``labels`` finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    return toxicity.without_toxic(docs, toxicity.train(docs.select("doc_id", "text", "lang").join(labels.hint("merge"), "doc_id")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, and one of rows that repeat entirely."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    copies = jaccard_join.near_duplicates(docs).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has."""
    return repeated_passages.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is
    written to the shared folder and read back as the next one's input."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
