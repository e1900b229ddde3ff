"""Scorer and trainer logs: scored rows, activations, batch and validation logs, model catalog.

Every log may hold exact repeated deliveries (task retries). ``distinct_*`` drops them with
one keyed shuffle; the key is the log's natural key, never a single hot column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCORED_KEY = ("run_id", "row_id", "is_adv")
ACTIVATION_KEY = ("run_id", "row_id", "is_adv", "layer")
BATCH_KEY = ("run_id", "epoch", "batch")
EPOCH_KEY = ("run_id", "epoch")


def distinct_scored(scored: DataFrame) -> DataFrame:
    return scored.dropDuplicates(list(SCORED_KEY))


def distinct_batches(batches: DataFrame) -> DataFrame:
    return batches.dropDuplicates(list(BATCH_KEY))


def distinct_epochs(val: DataFrame) -> DataFrame:
    return val.dropDuplicates(list(EPOCH_KEY))


def model_thresholds(meta: DataFrame, default: float = 0.5) -> DataFrame:
    """(model_id, family, threshold, use_act_loss, act_margin); a null threshold means 0.5."""
    return meta.select("model_id", "family",
                       F.coalesce(F.col("threshold"), F.lit(default)).alias("threshold"),
                       "use_act_loss", "act_margin")


def run_models(scored: DataFrame) -> DataFrame:
    """(run_id, model_id): the model each scoring run used; one model per run."""
    return scored.groupBy("run_id").agg(F.first("model_id").alias("model_id"))
