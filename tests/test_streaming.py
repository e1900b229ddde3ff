"""Streaming monitors: exactly-once alerts across a stop and restart, idempotent upserts."""

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from flowguard.session import read_upserted
from flowguard.streaming import monitor as Mon


def test_alerts_survive_restart(spark, data_dir):
    src_table = f"{data_dir}/sf0.01/scored_rows.parquet"
    scratch = tempfile.mkdtemp(prefix="flowguard-stream-")
    inbox = os.path.join(scratch, "inbox")
    rows = spark.read.parquet(src_table)
    # Deliver the rows in two files by scoring time; the second arrives after a restart and
    # re-delivers the last day of the first.
    cut = F.lit("2026-03-16 00:00:00").cast("timestamp_ntz")
    overlap = F.lit("2026-03-15 00:00:00").cast("timestamp_ntz")
    first, second = rows.where(F.col("scored_at") < cut), rows.where(F.col("scored_at") >= overlap)
    first.write.parquet(os.path.join(inbox, "part1"))
    meta = spark.read.parquet(f"{data_dir}/sf0.01/model_meta.parquet")
    sink, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    stream = Mon.read_scored_stream(spark, os.path.join(inbox, "*"))
    Mon.start_alerts(stream, meta, sink, ckpt).awaitTermination()
    n1 = spark.read.parquet(sink).count()
    second.write.parquet(os.path.join(inbox, "part2"))
    Mon.start_alerts(Mon.read_scored_stream(spark, os.path.join(inbox, "*")), meta, sink, ckpt).awaitTermination()
    Mon.start_alerts(Mon.read_scored_stream(spark, os.path.join(inbox, "*")), meta, sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink)
    n = out.count()
    assert n > n1
    assert out.select("run_id", "row_id", "is_adv").distinct().count() == n
    con = duckdb.connect()
    want = con.execute(f"""
        WITH d AS (SELECT DISTINCT * FROM '{src_table}'),
        s AS (SELECT d.*, list_avg(list_transform(det_logits, lambda q: 1 / (1 + exp(-q)))) AS a,
                     coalesce(m.threshold, 0.5) AS t
              FROM d LEFT JOIN '{data_dir}/sf0.01/model_meta.parquet' m USING (model_id))
        SELECT count(*) FROM s WHERE a > t""").fetchone()[0]
    assert n == want


def test_hourly_and_run_metrics_over_many_micro_batches(spark, data_dir):
    from flowguard.plans.stream_jobs import HOURLY_SCORING_VOLUME_SQL, RUN_METRICS_STREAM_SQL
    from tests.compare import assert_same, duck

    folder = f"{data_dir}/sf0.01"
    scratch = tempfile.mkdtemp(prefix="flowguard-stream-")
    inbox = os.path.join(scratch, "inbox")
    rows = spark.read.parquet(f"{folder}/scored_rows.parquet")
    # Four deliveries, the newest first, one file each, read one file per micro-batch.
    bounds = ["2026-03-09", "2026-03-16", "2026-03-23"]
    ts = F.col("scored_at")
    parts = [ts < F.lit(bounds[0]).cast("timestamp_ntz")]
    parts += [(ts >= F.lit(a).cast("timestamp_ntz")) & (ts < F.lit(b).cast("timestamp_ntz"))
              for a, b in zip(bounds, bounds[1:])]
    parts += [ts >= F.lit(bounds[-1]).cast("timestamp_ntz")]
    for i, cond in enumerate(reversed(parts)):
        rows.where(cond).coalesce(1).write.parquet(os.path.join(inbox, f"part{i}"))
    meta = spark.read.parquet(f"{folder}/model_meta.parquet")
    glob = os.path.join(inbox, "*")

    hourly, hourly_ckpt = os.path.join(scratch, "hourly"), os.path.join(scratch, "hourly_ckpt")
    Mon.start_hourly_volume(Mon.read_scored_stream(spark, glob, max_files_per_trigger=1), meta,
                            hourly, hourly_ckpt).awaitTermination()
    got = read_upserted(spark, hourly)
    want, cols = duck(folder, HOURLY_SCORING_VOLUME_SQL)
    assert_same([tuple(r) for r in got.collect()], got.columns, want, cols, keys=[0])

    runs, runs_ckpt = os.path.join(scratch, "runs"), os.path.join(scratch, "runs_ckpt")
    Mon.start_run_metrics(Mon.read_scored_stream(spark, glob, max_files_per_trigger=1),
                          runs, runs_ckpt).awaitTermination()
    got = read_upserted(spark, runs)
    want, cols = duck(folder, RUN_METRICS_STREAM_SQL)
    assert_same([tuple(r) for r in got.collect()], got.columns, want, cols, keys=[0])
