"""Streaming monitors over scored rows.

Scored rows arrive in any order and any time late, with repeated deliveries. Each monitor
remembers the (run_id, row_id, is_adv) keys it has seen, drops repeated deliveries, and writes
through a checkpointed sink, so a stopped job restarts from its checkpoint without losing or
repeating output. No row is too late: a backlog read out of time order is counted in full. The
keys seen grow with the stream; on a long one, keep them on disk with Spark's RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowguard.functions.columns import adv_score_mean, argmax
from flowguard.session import broadcast_bounded, upsert_table
from flowguard.sources.logs import SCORED_KEY, model_thresholds


def read_scored_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Scored rows as a stream from a Parquet folder (or file), with the table's schema."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(jvm_path):
        # The file source lists folders; a one-character glob class matches just this file.
        stripped = path.rstrip("/")
        path = f"{stripped[:-1]}[{stripped[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a scored row, however late they come."""
    return stream.dropDuplicates(list(SCORED_KEY))


def flagged_rows(stream: DataFrame, meta: DataFrame) -> DataFrame:
    """Scored rows with adv_score and the strict flag at their model's threshold."""
    th = broadcast_bounded(model_thresholds(meta).select("model_id", "threshold"))
    return (stream.join(th, "model_id", "left")
            .withColumn("adv_score", adv_score_mean("det_logits"))
            .withColumn("flagged", F.col("adv_score") > F.coalesce(F.col("threshold"), F.lit(0.5))))


def start_alerts(stream: DataFrame, meta: DataFrame, sink: str, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append one alert per distinct flagged scored row to a Parquet table (exactly once)."""
    alerts = (deduplicated(flagged_rows(stream, meta).where(F.col("flagged")))
              .select(*SCORED_KEY, "model_id", "adv_score", "scored_at"))
    w = (alerts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", sink))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def run_counts(stream: DataFrame) -> DataFrame:
    """Running per-run counts of distinct clean and perturbed rows and their correct ones."""
    rows = deduplicated(stream).withColumn("correct", argmax("logits") == F.col("label"))
    clean, adv = F.col("is_adv") == 0, F.col("is_adv") == 1
    return rows.groupBy("run_id").agg(
        F.count_if(clean).alias("clean_rows"), F.count_if(adv).alias("adv_rows"),
        F.count_if(clean & F.col("correct")).alias("clean_correct"),
        F.count_if(adv & F.col("correct")).alias("adv_correct"))


def run_metrics_view(counts: DataFrame) -> DataFrame:
    return counts.select(
        "run_id", F.col("clean_rows").cast("long"), F.col("adv_rows").cast("long"),
        F.try_divide(F.col("clean_correct").cast("double"), F.col("clean_rows").cast("double")).alias("clean_accuracy"),
        F.try_divide(F.col("adv_correct").cast("double"), F.col("adv_rows").cast("double")).alias("adv_accuracy"))


def _upsert_batches(table: str, key: list[str], view):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_table(view(batch), table, key)
    return write


def start_run_metrics(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Keep a per-run metrics table current: each micro-batch upserts the runs it changed."""
    w = (run_counts(stream).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(_upsert_batches(table, ["run_id"], run_metrics_view)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def hourly_counts(stream: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct scored rows and flagged rows per hour of scoring time."""
    rows = flagged_rows(deduplicated(stream), meta)
    # Truncated without going through an instant, as some zones skip or repeat an hour.
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute("scored_at"), F.expr("extract(second from scored_at)"))
    return rows.groupBy((F.col("scored_at") - past).alias("window_start")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.coalesce(F.col("flagged"), F.lit(False))).cast("long").alias("flagged_rows"))


def start_hourly_volume(stream: DataFrame, meta: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    w = (hourly_counts(stream, meta).writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(_upsert_batches(table, ["window_start"], lambda b: b)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()
