"""How corpus filters interact: what each one removes in every order.

Each document is reduced to the set of filters it fails. Four filters look at
its text alone. The fifth, an exact copy of an earlier document, is found by a
semi-join of the table with itself on a hash of the text, the text and a
smaller ``doc_id``. The failures of both kinds are united per document and
counted by combination. All orders of the filters are then worked out from
those few counts, so no order runs over the documents again.
"""

from __future__ import annotations

import json
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import stored

#: Filters by letter: too short, too repetitive, too many capitals, symbols
#: of markup or code, and copies of an earlier document.
FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
#: Parts that the copies of one text are dealt into.
SALTS = 64


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def text_failures(text: str) -> int:
    """Bits of the filters A to D that a text fails. Words are separated by
    ASCII white space and compared with their case."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text),
        "D": len(data.translate(None, SYMBOLS)) < len(data),
    }
    return sum(_bit(letter) for letter, failed in fails.items() if failed)


def _later_copies(texts: DataFrame) -> DataFrame:
    """Rows whose text a row with a smaller ``doc_id`` has too.

    The copies of a text are dealt by salt, and the smallest of them goes to
    each salt in use, so that one very common text spreads over many tasks.
    Only texts whose hash occurs again are compared.
    """
    marks = texts.groupBy("hash").agg(F.count("*").alias("held"), F.collect_set("salt").alias("salts"))
    shared = marks.where("held > 1")
    again = texts.join(shared.select("hash", F.explode("salts").alias("salt")).hint("merge"), ["hash", "salt"], "left_semi")
    again = stored(again, "texts-of-shared-hashes")
    first = again.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.collect_set("salt").alias("salts")).select(
        "hash", F.col("text").alias("same"), "first", F.explode("salts").alias("salt"))
    earlier = (F.col("text") == F.col("same")) & (F.col("first") < F.col("doc_id"))
    a, b = again.alias("a"), first.alias("b").hint("merge")
    return a.join(b, (F.col("a.hash") == F.col("b.hash")) & (F.col("a.salt") == F.col("b.salt")) & earlier, "left_semi")


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, bits, rows``: the filters that documents fail, as bits
    in the order of ``FILTERS``, and the number of equal rows."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                        text.alias("text"), F.xxhash64(text).alias("hash"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
    row = ["doc_id", "part", "hash"]

    def run(batches):
        for batch in batches:
            bits = pa.array([text_failures(t) for t in batch.column(3).to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], bits], [*row, "bits"])

    own = texts.select(*row, "text").mapInArrow(run, "doc_id long, part string, hash long, bits int").withColumn("rows", F.lit(1))
    copies = _later_copies(texts).select(*row, F.lit(_bit("E")).alias("bits"), F.lit(0).alias("rows"))
    return own.union(copies).groupBy(*row).agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows")).drop("hash")


def _orders() -> Column:
    """Every step of every order, with its filter and those before it."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": _bit(letter), "before": sum(map(_bit, order[:i]))}
             for order in permutations(FILTERS) for i, letter in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per language.

    One row per ``part`` (a ``lang``, null as the empty string),
    ``filter_order`` and ``step``, with numbers of documents: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (its filter fails them, but an
    earlier one had removed them), ``unique_fails`` (only its filter fails
    them), ``good_lost`` and ``toxic_lost`` (removed here and labelled
    ``quality`` 1 or ``toxic`` 1) and ``shapley`` (what its filter removes,
    summed over all orders).

    A null text counts as empty. Repeated rows count each time and are no
    copies of each other; a row with a null ``doc_id`` is neither earlier nor
    later than others. Documents without a label are neither good nor toxic;
    of several labels one that says so is enough. An empty table gives no rows.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("bad"))
    count = lambda flag: F.sum(F.when(F.col(flag), F.col("rows")).otherwise(0)).alias(flag)
    combined = stored(failures(docs).join(known.hint("merge"), "doc_id", "left").groupBy("part", "bits").agg(
        F.sum("rows").alias("rows"), count("good"), count("bad")), "failed-filters")
    steps = combined.withColumn("at", F.explode(_orders())).select("*", "at.*")
    fails, gone = F.col("bits").bitwiseAND(F.col("own")) > 0, F.col("bits").bitwiseAND(F.col("before")) > 0
    total = lambda condition, value, name: F.sum(F.when(condition, F.col(value)).otherwise(0)).alias(name)
    orders = F.lit(120) / F.bit_count("bits")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, "rows", "kept"), total(fails & ~gone, "rows", "removed"), total(fails & gone, "rows", "redundant"),
        total(F.col("bits") == F.col("own"), "rows", "unique_fails"), total(fails & ~gone, "good", "good_lost"),
        total(fails & ~gone, "bad", "toxic_lost"),
        F.sum(F.when(fails, F.col("rows") * orders).otherwise(0)).cast("long").alias("shapley"))
