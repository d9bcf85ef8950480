"""Key/value SequenceFiles (text keys, integer values).

Hadoop SequenceFiles have no DataFrame source, so this is the one place
where rows pass through the RDD API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INT_RANGE = range(-2 ** 31, 2 ** 31)


def _int32(value: int) -> int:
    if value not in INT_RANGE:
        raise ValueError(f"{value} does not fit an integer of 32 bits; write the values as text")
    return value


def write_sequence(df: DataFrame, key: str, value: str, path: str, as_text: bool = False) -> str:
    """Write (key, value) pairs with text keys and 32-bit integer values. A
    larger value ends the job with an error; ``as_text`` writes all values as
    text instead. The value type never depends on the data."""
    kind = str if as_text else _int32
    df.select(F.col(key).cast("string"), F.col(value)).rdd.map(lambda r: (r[0], kind(r[1]))).saveAsSequenceFile(path)
    return path


def read_sequence(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read (key, value) pairs back as ``key string, value bigint``."""
    rdd = spark.sparkContext.sequenceFile(path)
    return (spark.createDataFrame(rdd.map(lambda kv: (kv[0], str(kv[1]))), f"{key} string, {value} string")
            .select(key, F.col(value).cast("bigint").alias(value)))
