"""Exact comparisons of score distributions: areas under ROC curves and largest gaps.

Both need running totals along the sorted scores of a group. Equal scores are added up first; the rest
is spread over tasks by score ranges, so a group with any share of all rows is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.functions.columns import adv_score_mean
from flowguard.session import broadcast_bounded, run_dir, write_table
from flowguard.sources.logs import SCORED_KEY, model_thresholds


def running_totals(counts: DataFrame, groups: list[str], order: str, values: list[str]) -> DataFrame:
    """The rows with ``upto_<value>``: the sum of each value over the group's rows up to this one by ``order``.

    A group must hold each value of ``order`` once. Rows are range-partitioned by group and order and
    written; the sums of each group in each range then tell what comes before a range.
    """
    ranged = counts.repartitionByRange(*groups, order).withColumn("__range", F.spark_partition_id())
    ranged = write_table(ranged, run_dir(counts.sparkSession, "ranges"))
    sums = ranged.groupBy(*groups, "__range").agg(*[F.sum(v).alias(f"__before_{v}") for v in values])
    earlier = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*groups, "__range", *[F.coalesce(F.sum(f"__before_{v}").over(earlier), F.lit(0)).alias(f"__before_{v}") for v in values])
    inside = Window.partitionBy(*groups, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    totals = [(F.sum(v).over(inside) + F.col(f"__before_{v}")).alias(f"upto_{v}") for v in values]
    return ranged.join(broadcast_bounded(before), [*groups, "__range"]).select(*counts.columns, *totals)


def area_under_curve(rows: DataFrame, groups: list[str], score: str, positive: Column) -> DataFrame:
    """``groups`` and ``auc``: the share of (positive, other) pairs in which the positive row scores higher.

    Equal scores count half. Null where either side has no rows; null scores are left out.
    """
    counts = rows.where(F.col(score).isNotNull()).groupBy(*groups, score) \
        .agg(F.count_if(positive).alias("ups"), F.count_if(~positive).alias("downs"))
    ranked = running_totals(counts, groups, score, ["downs"])
    # In doubles, as the number of pairs may pass 64 bits.
    won = F.sum(F.col("ups").cast("double") * (F.col("upto_downs") - F.col("downs") / 2))
    pairs = F.sum("ups").cast("double") * F.sum("downs")
    return ranked.groupBy(*groups).agg(F.try_divide(won, pairs).alias("auc"))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Per scoring run, how well scores rank intrusions above benign flows (on clean rows and on perturbed
    copies) and perturbed copies above clean rows; null without rows on both sides."""
    clean = F.col("is_adv") == 0
    rows = scored.select(*SCORED_KEY, "label", (F.get("logits", F.lit(1)) - F.get("logits", F.lit(0))).alias("margin"),
                         adv_score_mean("det_logits").alias("adv_score")).dropDuplicates(list(SCORED_KEY))
    measure = lambda name, score, positive: F.struct(F.lit(name).alias("measure"), F.col(score).alias("score"), positive.alias("positive"))
    task = F.when(clean, measure("clean", "margin", F.col("label") == 1)).otherwise(measure("adv", "margin", F.col("label") == 1))
    long = rows.select("run_id", F.explode(F.array(task, measure("detector", "adv_score", ~clean))).alias("m")).select("run_id", "m.*")
    areas = area_under_curve(long, ["run_id", "measure"], "score", F.col("positive"))
    value = lambda name: F.max(F.when(F.col("measure") == name, F.col("auc")))
    return areas.groupBy("run_id").agg(value("clean").alias("task_auc_clean"), value("adv").alias("task_auc_adv"), value("detector").alias("detector_auc"))


def score_drift(scored: DataFrame, meta: DataFrame, reference_days: int = 7) -> DataFrame:
    """Per detector model and day, how far clean rows' scores have moved from the model's first days.

    ``shift`` is the largest difference between the shares of rows up to any score. ``scored_at`` counts
    as stored. The day's share is constant between two of its scores while the reference's only grows, so
    the largest difference lies at one of the day's scores or just below it.
    """
    rows = scored.where((F.col("is_adv") == 0) & F.col("det_logits").isNotNull()).select(
        *SCORED_KEY, "model_id", F.to_date("scored_at").alias("day"), adv_score_mean("det_logits").alias("score")).dropDuplicates(list(SCORED_KEY))
    daily = rows.groupBy("model_id", "day", "score").agg(F.count(F.lit(1)).alias("n"))
    first = daily.groupBy("model_id").agg(F.min("day").alias("first"))
    daily = daily.join(broadcast_bounded(first), "model_id")
    early = F.col("day") < F.date_add("first", reference_days)
    reference = running_totals(daily.groupBy("model_id", "score").agg(F.sum(F.when(early, F.col("n")).otherwise(0)).alias("ref")),
                               ["model_id"], "score", ["ref"])
    own = running_totals(daily.select("model_id", "day", "score", "n"), ["model_id", "day"], "score", ["n"])
    totals = daily.groupBy("model_id", "day").agg(F.sum("n").alias("rows"), F.sum(F.when(early, F.col("n")).otherwise(0)).alias("ref_rows"))
    totals = totals.withColumn("ref_rows", F.sum("ref_rows").over(Window.partitionBy("model_id")))
    thresholds = model_thresholds(meta).select("model_id", "threshold")
    both = own.join(reference, ["model_id", "score"]).join(broadcast_bounded(totals), ["model_id", "day"]) \
        .join(broadcast_bounded(thresholds), "model_id", "left")
    gap = lambda day, ref: F.abs(day / F.col("rows") - ref / F.col("ref_rows"))
    at, below = gap(F.col("upto_n"), F.col("upto_ref")), gap(F.col("upto_n") - F.col("n"), F.col("upto_ref") - F.col("ref"))
    flagged = F.when(F.col("score") > F.coalesce("threshold", F.lit(0.5)), F.col("n")).otherwise(0)
    return both.groupBy("model_id", "day").agg(F.sum("n").alias("rows"), (F.sum(flagged) / F.sum("n")).alias("flagged_share"),
                                               F.max(F.greatest(at, below)).alias("shift"))
