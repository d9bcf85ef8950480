"""Word counts, frequency ranking and a two-stage inverted index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import words
from clicklens.operators.ranking import global_rank


def tokens(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    return docs.select(*keep, F.explode(words(F.col(text))).alias("word"))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Case-sensitive counts of space/tab/newline separated tokens; counts
    are combined map-side before the shuffle."""
    return tokens(docs, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def words_by_frequency(counts: DataFrame) -> DataFrame:
    """Words by count descending, ties by word; rank is the 1-based place."""
    ranked = global_rank(counts, [F.desc("n"), F.asc("word")], "rank")
    return ranked.select("rank", "word", "n")


def index_stage_one(docs: DataFrame, text: str = "text", file: str = "source") -> DataFrame:
    """Occurrences per (word, file); a null file is named by the empty string."""
    t = docs.select(F.coalesce(F.col(file), F.lit("")).alias("file"), F.col(text).alias("text"))
    return tokens(t, "text", ("file",)).groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))


def index_stage_two(stage_one: DataFrame) -> DataFrame:
    """One row per word: postings (file, n) sorted by n descending, then file."""
    entry = F.struct((-F.col("n")).alias("neg"), F.col("file").alias("file"), F.col("n").alias("n"))
    return stage_one.groupBy("word").agg(
        F.transform(F.sort_array(F.collect_list(entry)),
                    lambda e: F.struct(e["file"].alias("file"), e["n"].alias("n"))).alias("postings"))


def word_index(docs: DataFrame, text: str = "text", key: str = "doc_id", block_documents: int = 4096) -> DataFrame:
    """``word, block, postings``: the documents (``key, n``) that hold each
    word, cut into blocks of about ``block_documents`` documents, so the list
    of a very common word is never gathered whole.

    The texts are dealt out by block; all counting is then done in place, so no
    row per word and document is ever shuffled."""
    blocks = max(1, -(-docs.count() // block_documents))
    t = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc_id"), F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), text)
    counts = tokens(t.repartition(blocks, "block"), text, ("doc_id", "block")).groupBy("word", "block", "doc_id").agg(F.count("*").alias("n"))
    return counts.groupBy("word", "block").agg(F.collect_list(F.struct("doc_id", "n")).alias("postings"))


def search_index(index: DataFrame, queries: Sequence[Sequence[str]]) -> DataFrame:
    """``query, doc_id, occurrences`` for the documents that hold every word of
    a query; ``query`` is its place in ``queries``, from 1.

    First, without reading any postings, the blocks that lack a word of a query
    are left out. The postings of the others are then counted per document.
    """
    asked = [(i, word, len(set(query))) for i, query in enumerate(queries, 1) for word in dict.fromkeys(query)]
    wanted = index.sparkSession.createDataFrame(asked, "query int, word string, needed int")
    # The list of words reaches the scan, where files sorted by word skip the rest.
    found = index.where(F.col("word").isin(sorted({word for _, word, _ in asked}))).join(wanted, "word")
    whole = found.groupBy("query", "block", "needed").agg(F.count("*").alias("held")).where("held = needed").select("query", "block")
    hits = found.join(whole, ["query", "block"], "left_semi").select("query", "needed", F.inline("postings"))
    return hits.groupBy("query", "doc_id", "needed").agg(F.count("*").alias("held"), F.sum("n").alias("occurrences")).where(
        "held = needed").select("query", "doc_id", "occurrences")
