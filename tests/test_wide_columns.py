"""Codes of columns with very many distinct values, and stream times in other time zones."""

from pyspark.sql import functions as F

from flowguard.operators.wide_columns import encode_column, write_vocabulary
from flowguard.plans import stream_jobs


def test_hundreds_of_thousands_of_values(spark, tmp_path):
    rows = spark.range(300_000).select((F.col("id") * 7919 % 300_000).cast("string").alias("x"))
    vocabulary = write_vocabulary(rows.union(rows.limit(50)), "x", str(tmp_path / "vocabulary"))
    assert vocabulary.count() == 300_000
    ordered = sorted(map(str, range(300_000)))
    asked = spark.createDataFrame([("0",), ("299999",), ("77",), ("new",), (None,)], "x string")
    found = {r.x: r.code for r in encode_column(asked, "x", spark.read.parquet(str(tmp_path / "vocabulary")), "code").collect()}
    assert found == {"0": 0, "299999": ordered.index("299999"), "77": ordered.index("77"), "new": -1, None: -1}


def test_case_space_and_null_are_values(spark, tmp_path):
    rows = spark.createDataFrame([("b",), ("B",), ("b ",), ("é",), (None,), ("b",)], "x string")
    vocabulary = write_vocabulary(rows, "x", str(tmp_path / "vocabulary"))
    assert [r.value for r in vocabulary.orderBy("code").collect()] == ["B", "b", "b ", "nan", "é"]


def test_streams_give_utc_times_in_any_zone(spark, data_dir):
    scored = spark.read.parquet(f"{data_dir}/sf0.001/scored_rows.parquet").select("run_id", "row_id", "is_adv", F.unix_seconds(F.concat("scored_at", F.lit("Z")).cast("timestamp")).alias("at"))
    hours = {r.h for r in spark.read.parquet(f"{data_dir}/sf0.001/scored_rows.parquet").select(F.date_format("scored_at", "yyyy-MM-dd HH:00:00").alias("h")).distinct().collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        alerts = stream_jobs.alert_stream(spark, f"{data_dir}/sf0.001").select("run_id", "row_id", "is_adv", F.unix_seconds("scored_at").alias("at"))
        assert alerts.count() > 0 and alerts.exceptAll(alerts.join(scored.distinct(), ["run_id", "row_id", "is_adv", "at"], "left_semi")).isEmpty()
        found = stream_jobs.hourly_scoring_volume(spark, f"{data_dir}/sf0.001")
        assert {r.h for r in found.select(F.col("window_start").cast("string").alias("h")).collect()} == hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
