"""The scheduled run over all waiting analysis tasks."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.plans.pages import page_conversion_job
from clicklens.plans.products import area_top3_product_job
from clicklens.plans.sessions import session_analysis_job
from clicklens.session import fresh_dir
from clicklens.sources.tables import read_table

#: The job of each task type, and its columns that become area, id and value.
JOBS = {
    "session": (session_analysis_job, ("null", "category_id", "click_count")),
    "page": (page_conversion_job, ("null", "step", "pv")),
    "product": (area_top3_product_job, ("area", "product_id", "click_count")),
}
RESULT = "task_id int, task_type string, area string, id bigint, value bigint"


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def task_queue_job(spark: SparkSession, root: str, status: str = "new", target: str | None = None) -> DataFrame:
    """Run every task whose status is ``status`` and return all result rows.

    Each job stores its own results under its task, replacing earlier ones.
    Types without a job are left waiting. A copy of the task table is written
    to ``target`` (a new folder by default), in which the tasks that ran are
    ``finished`` and carry the times of this run.
    """
    tasks = read_table(spark, root, "task")
    waiting = tasks.where((F.col("task_status") == status) & F.col("task_type").isin(*JOBS))
    results, runs = [spark.createDataFrame([], RESULT)], []
    for task_id, kind in waiting.select("task_id", "task_type").distinct().orderBy("task_id").collect():
        job, (area, key, value) = JOBS[kind]
        started = _now()
        rows = job(spark, root, task_id=task_id)
        runs.append((task_id, started, _now()))
        results.append(rows.select("task_id", F.lit(kind).alias("task_type"), F.expr(area).cast("string").alias("area"),
                                   F.col(key).cast("long").alias("id"), F.col(value).cast("long").alias("value")))
    ran = spark.createDataFrame(runs, "task_id int, started string, finished string")
    done = F.col("started").isNotNull()
    updates = {"start_time": F.col("started"), "finish_time": F.col("finished"), "task_status": F.lit("finished")}
    tasks.join(ran, "task_id", "left").select(
        *(F.when(done, updates[c]).otherwise(F.col(c)).alias(c) if c in updates else c for c in tasks.columns)
    ).write.mode("overwrite").parquet(target or fresh_dir(spark, "tasks"))
    return reduce(DataFrame.unionByName, results)
