"""Running daily traffic per phone over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.operators.traffic import dated_traffic
from clicklens.streaming.ad_clicks import use_rocksdb_state
from clicklens.streaming.keyed_log import KeyedLog


def daily_traffic_log(path: str) -> KeyedLog:
    """The stored totals per date and phone."""
    return KeyedLog(path, "date date, phone string, lines bigint, up bigint, down bigint", ["date", "phone"])


def start_daily_traffic(lines: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None,
                        compact_every: int = 50) -> StreamingQuery:
    """Keep lines and bytes per date and phone in ``daily_traffic_log(out_dir)``.

    There is no watermark, so a line counts however late it arrives. A
    replayed micro-batch writes the same totals again.
    """
    use_rocksdb_state(lines.sparkSession)
    log = daily_traffic_log(out_dir)
    totals = dated_traffic(lines, "value").groupBy("date", "phone").agg(
        F.count("*").alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    return (totals.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id, compact_every))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
