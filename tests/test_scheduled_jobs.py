import os

from pyspark.sql import functions as F

from clicklens.plans import task_queue, traffic
from clicklens.sources.tables import read_table
from tests.oracle import check, duck, spark_rows


def test_daily_traffic_over_two_runs(spark, odd_root, scratch_dir):
    lines = read_table(spark, odd_root, "traffic_log").select("line")
    first = F.xxhash64("line") % 2 == 0
    folder, run = f"{scratch_dir}/lines", f"{scratch_dir}/run"
    lines.where(first).repartition(3).write.option("lineSep", "\n").text(folder)
    traffic.stream_daily_traffic(spark, folder, max_files=1, run_dir=run)
    lines.where(~first).repartition(2).write.mode("append").option("lineSep", "\n").text(folder)
    got = traffic.stream_daily_traffic(spark, folder, max_files=1, run_dir=run)
    check(got, duck(odd_root), traffic.DAILY_TRAFFIC_SQL, columns=["date", "phone", "lines", "up", "down", "total"])


def test_queue_runs_each_waiting_task_as_if_alone(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = {r.task_id: r for r in read_table(spark, root, "task").collect()}
    got = spark_rows(task_queue.task_queue_job(spark, root, target=f"{scratch_dir}/tasks"))
    ran = {i for i, r in before.items() if r.task_status == "new" and r.task_type in task_queue.JOBS}
    assert ran and got and {row[0] for row in got} <= ran
    for task_id in ran:
        job, (area, key, value) = task_queue.JOBS[before[task_id].task_type]
        alone = spark_rows(job(spark, root, task_id=task_id).select(F.expr(area), key, value))
        assert sorted(alone, key=repr) == sorted((row[2:] for row in got if row[0] == task_id), key=repr)
    after = {r.task_id: r for r in spark.read.parquet(f"{scratch_dir}/tasks").collect()}
    assert after.keys() == before.keys()
    assert all(after[i] == before[i] for i in before.keys() - ran)
    assert all(after[i].task_status == "finished" and after[i].start_time <= after[i].finish_time for i in ran)


def test_queue_without_waiting_tasks(spark, odd_root, scratch_dir):
    assert task_queue.task_queue_job(spark, odd_root, "no such status", f"{scratch_dir}/tasks").count() == 0
