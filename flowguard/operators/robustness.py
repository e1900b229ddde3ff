"""Robustness reports over test flows: per attack category and per feature.

Both are one pass over model outcomes or prepared rows followed by a partially aggregated
``groupBy`` (or a single wide aggregate), so a category holding a large share of the rows is
combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.functions import network as N
from flowguard.functions.columns import category_text
from flowguard.functions.shipping import ship_package

# Budgets of the one-step signed-gradient attack swept by the robustness curve; 0 is the
# clean input.
CURVE_BUDGETS = (0.0, 0.025, 0.05, 0.1, 0.2)


def _share(cond) -> F.Column:
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def category_robustness(outcomes: DataFrame, thresholds: dict[int, float]) -> DataFrame:
    """Per model and attack category: accuracy on clean and perturbed copies, the share of
    rows the perturbation turns from correct to wrong, and the detection rate of perturbed
    copies at the model's alert threshold (null for models without detectors).

    ``outcomes`` has one row per (model, test flow) with both predictions and scores.
    """
    flat = [x for k, v in sorted(thresholds.items()) for x in (F.lit(int(k)), F.lit(float(v)))]
    th = F.element_at(F.create_map(*flat), F.col("model_id")) if flat else F.lit(0.5)
    clean_ok = F.col("clean_prediction") == F.col("label")
    adv_ok = F.col("adv_prediction") == F.col("label")
    return (outcomes.withColumn("category", category_text(S.STRATUM))
            .groupBy("model_id", F.col("category").alias(S.STRATUM))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg(F.col("label").cast("double")).alias("intrusion_share"),
                 _share(clean_ok).alias("clean_accuracy"),
                 _share(adv_ok).alias("adv_accuracy"),
                 _share(clean_ok & ~adv_ok).alias("flipped_share"),
                 F.avg(F.when(F.col("adv_score").isNotNull(),
                              F.when(F.col("adv_score") > th, 1.0).otherwise(0.0))).alias("adv_detected_share")))


def feature_drift(prepared_test: DataFrame, features=S.FEATURES) -> DataFrame:
    """Mean and population standard deviation of each feature of test rows, in the units the
    training statistics define (training rows have mean 0 and deviation 1 there).

    One wide aggregate over the feature vectors: no explode, one partial row per task.
    """
    aggs = []
    for i in range(len(features)):
        x = F.col("features")[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    wide = prepared_test.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    per = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i).alias("pos"), F.col(f"m{i}").alias("test_mean"),
                 F.col(f"s{i}").alias("test_sd")) for i, f in enumerate(features)]))
    return (wide.select("rows", per.alias("p"))
            .select("p.feature", "p.pos", "rows", "p.test_mean", "p.test_sd",
                    F.abs(F.col("p.test_mean")).alias("mean_shift")))


def _curve_fn(bmodels, budgets: tuple, n_table: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = bmodels.value
        idx = {f: i for i, f in enumerate(S.FEATURES)}
        plan = [(m, np.array([idx[f] for f in m.features], dtype=np.int64)) for m in models.values()]
        # Partial counts per (model, budget) for this task; summed by a keyed aggregation.
        acc = {}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            flat = batch.column("features").flatten().to_numpy(zero_copy_only=False)
            X = np.asarray(flat, dtype=np.float64).reshape(n, n_table)
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            for model, pos in plan:
                x = X[:, pos]
                step = model.mask * np.sign(model.network.input_gradient(x, y))
                for e in budgets:
                    f = model.network.forward(x + e * step)
                    ok = int((f.logits.argmax(axis=1) == y).sum())
                    flagged = None
                    if f.det_logits is not None:
                        flagged = int((N.sigmoid(f.det_logits).mean(axis=1) > model.threshold).sum())
                    a = acc.setdefault((model.model_id, e), [0, 0, None])
                    a[0] += n
                    a[1] += ok
                    if flagged is not None:
                        a[2] = (a[2] or 0) + flagged
        if acc:
            keys = sorted(acc)
            yield pa.RecordBatch.from_pydict({
                "model_id": pa.array([k[0] for k in keys], pa.int64()),
                "eps": pa.array([float(k[1]) for k in keys], pa.float64()),
                "rows": pa.array([acc[k][0] for k in keys], pa.int64()),
                "correct": pa.array([acc[k][1] for k in keys], pa.int64()),
                "flagged": pa.array([acc[k][2] for k in keys], pa.int64())})
    return run


def robustness_curve(rows: DataFrame, models: dict, budgets: tuple = CURVE_BUDGETS,
                     n_table: int = len(S.FEATURES)) -> DataFrame:
    """Accuracy and detection rate of every model on test rows perturbed by the one-step
    signed-gradient attack at each budget in ``budgets`` (0 gives the clean accuracy).

    The gradient sign is computed once per row and model and reused for every budget. Each
    task emits one partial count per (model, budget); a keyed sum combines them.
    """
    spark = rows.sparkSession
    ship_package(spark)
    bmodels = spark.sparkContext.broadcast(models)
    partial = rows.select("features", "label").mapInArrow(
        _curve_fn(bmodels, tuple(float(b) for b in budgets), n_table),
        "model_id bigint, eps double, rows bigint, correct bigint, flagged bigint")
    return (partial.groupBy("model_id", "eps")
            .agg(F.sum("rows").alias("rows"), F.sum("correct").alias("correct"), F.sum("flagged").alias("flagged"))
            .select("model_id", "eps", "rows",
                    (F.col("correct") / F.col("rows")).alias("accuracy"),
                    (F.col("flagged") / F.col("rows")).alias("detected_share")))
