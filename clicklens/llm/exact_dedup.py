"""Exact de-duplication as a tree merge of digest runs.

Documents are dealt into runs by a hash of their id. Each run is reduced to
one entry per digest, and runs then merge ``fan_in`` at a time until one is
left. Every level combines the entries of a digest map-side before it
exchanges them, so a text that fills a third of the corpus never gathers in
one task. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import stored

#: The characters that don't count when texts are compared.
WHITE_SPACE = " \t\n\x0b\x0c\r"
DIGEST = ["text_sha256", "check_hash", "check_length"]


def normalised(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def digests(docs: DataFrame, runs: int) -> DataFrame:
    """One small row per document: its digest, what verifies it, its rank
    among equal texts and its run. A second hash and the length stand beside
    the digest, so two texts merge only if all three agree."""
    text = normalised(F.col("text"))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("chars"),
        text.alias("plain"),
    ).select(
        "doc_id", F.sha2(F.col("plain").cast("binary"), 256).alias("text_sha256"),
        F.xxhash64("plain").alias("check_hash"), F.length("plain").alias("check_length"),
        F.struct((-F.col("chars")).alias("order"), "doc_id").alias("best"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run"))


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge all runs into one: an entry per digest with its best document,
    its number of documents and the first-level runs that hold it."""
    merged = entries.groupBy(*DIGEST, "run").agg(F.min("best").alias("best"), F.count("*").alias("group_size"))
    merged = merged.withColumn("held_by", F.array("run"))
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = merged.groupBy(*DIGEST, F.floor(F.col("run") / fan_in).cast("int").alias("run")).agg(
            F.min("best").alias("best"), F.sum("group_size").alias("group_size"),
            F.flatten(F.collect_list("held_by")).alias("held_by"))
    return merged


def exact_duplicates(docs: DataFrame, runs: int = 1024, fan_in: int = 32) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each document.

    Texts are equal when they are identical without ASCII white space. Of
    equal texts the longest original stays, then the smallest ``doc_id``.
    Null texts are empty texts, and all empty texts are equal. A repeated
    ``doc_id`` with equal texts is one more member of its group; each of its
    rows is returned. A null ``doc_id`` ranks before all others.
    """
    entries = stored(digests(docs, runs), "digests")
    winners = merge_runs(entries, runs, fan_in).select(
        *DIGEST, F.explode("held_by").alias("run"), F.col("best.doc_id").alias("keep_id"), "group_size")
    # The run is part of the join key: a hot digest meets its winner run by run.
    return entries.join(winners, [*DIGEST, "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns. A document is
    known by its ``doc_id`` and text, so a repeated ``doc_id`` loses only the
    texts that are copies. Rows with a null ``doc_id`` stay, but rows that
    repeat entirely are one."""
    copies = exact_duplicates(docs.where("doc_id is not null")).where(~F.col("kept"))
    digest = F.sha2(normalised(docs["text"]).cast("binary"), 256)
    return docs.join(copies, (docs["doc_id"] == copies["doc_id"]) & (digest == copies["text_sha256"]), "left_anti").dropDuplicates()
