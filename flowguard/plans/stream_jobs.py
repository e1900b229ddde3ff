"""Streaming jobs run to completion over the rows available now, then read back."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.plans.scoring_jobs import _SCORED
from flowguard.session import output_dir, read_upserted
from flowguard.streaming import monitor as Mon


def _dirs(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return output_dir(spark, name, tag, "table"), output_dir(spark, name, tag, "checkpoint")


def _source(folder: str) -> str:
    return f"{folder.rstrip('/')}/scored_rows.parquet"


def _meta(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/model_meta.parquet")


def alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    src = _source(folder)
    table, ckpt = _dirs(spark, "alert_stream", src)
    Mon.start_alerts(Mon.read_scored_stream(spark, src), _meta(spark, folder), table, ckpt).awaitTermination()
    # Stored without a time zone, in UTC; the parts give that instant in a session of any zone.
    at = F.col("scored_at")
    instant = F.make_timestamp(F.year(at), F.month(at), F.day(at), F.hour(at), F.minute(at), F.expr("extract(second from scored_at)"), F.lit("UTC"))
    return spark.read.parquet(table).withColumn("scored_at", instant)


def run_metrics_stream(spark: SparkSession, folder: str) -> DataFrame:
    src = _source(folder)
    table, ckpt = _dirs(spark, "run_metrics_stream", src)
    Mon.start_run_metrics(Mon.read_scored_stream(spark, src), table, ckpt).awaitTermination()
    return read_upserted(spark, table)


def hourly_scoring_volume(spark: SparkSession, folder: str) -> DataFrame:
    src = _source(folder)
    table, ckpt = _dirs(spark, "hourly_scoring_volume", src)
    Mon.start_hourly_volume(Mon.read_scored_stream(spark, src), _meta(spark, folder), table, ckpt).awaitTermination()
    return read_upserted(spark, table)


# DuckDB SQL of the final results over the whole table.

HOURLY_SCORING_VOLUME_SQL = _SCORED + """
SELECT date_trunc('hour', scored_at) AS window_start, count(*) AS rows,
  count(*) FILTER (WHERE flagged) AS flagged_rows
FROM f GROUP BY 1
"""

ALERT_STREAM_SQL = _SCORED + """
SELECT run_id, row_id, is_adv, model_id, adv_score, scored_at FROM f WHERE flagged
"""

RUN_METRICS_STREAM_SQL = _SCORED + """
SELECT run_id, count(*) FILTER (WHERE is_adv = 0) AS clean_rows, count(*) FILTER (WHERE is_adv = 1) AS adv_rows,
  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_adv = 0) AS clean_accuracy,
  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_adv = 1) AS adv_accuracy
FROM f GROUP BY run_id
"""
