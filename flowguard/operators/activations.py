"""Clean-versus-perturbed activation distances and the losses built on them.

Pairing is one keyed aggregation on (run_id, row_id, layer): it removes repeated deliveries
and brings the two copies together without a self-join. Everything after it is a partial
aggregation per (run, layer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.columns import mean_sq_distance
from flowguard.session import broadcast_bounded, collect_bounded

MARGINS_DEFAULT = (0.0021, 0.0043)
DISTANCE_FLOOR = 1e-8


def _grouped(acts: DataFrame) -> DataFrame:
    def side(flag):
        return F.first(F.when(F.col("is_adv") == flag, F.col("activation")), ignorenulls=True)
    return acts.groupBy("run_id", "row_id", "layer").agg(
        F.max((F.col("is_adv") == 0).cast("int")).alias("has_clean"),
        F.max((F.col("is_adv") == 1).cast("int")).alias("has_adv"),
        side(0).alias("h_clean"), side(1).alias("h_adv"))


def pair_activations(acts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs, quarantine). A pair has both copies with non-null activations of equal width.

    Quarantined rows carry a reason: ``unpaired``, ``null_activation`` or ``width_mismatch``.
    """
    g = _grouped(acts)
    reason = (F.when((F.col("has_clean") == 0) | (F.col("has_adv") == 0), F.lit("unpaired"))
              .when(F.col("h_clean").isNull() | F.col("h_adv").isNull(), F.lit("null_activation"))
              .when(F.size("h_clean") != F.size("h_adv"), F.lit("width_mismatch")))
    g = g.withColumn("reason", reason)
    pairs = g.where(F.col("reason").isNull()).select("run_id", "row_id", "layer", "h_clean", "h_adv")
    quarantine = g.where(F.col("reason").isNotNull()).select("run_id", "row_id", "layer", "reason")
    return pairs, quarantine


def pair_distance(acts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """d = mean over units of (h_adv - h_clean)^2 per pair, plus the quarantine."""
    pairs, quarantine = pair_activations(acts)
    return pairs.select("run_id", "row_id", "layer",
                        mean_sq_distance(F.col("h_clean"), F.col("h_adv")).alias("d")), quarantine


def layer_profile(acts: DataFrame) -> DataFrame:
    """Per (run, layer): pairs, mean d, scale = sqrt(mean h_clean^2) and d / (scale^2 + 1e-12)."""
    pairs, _ = pair_activations(acts)
    sq = F.aggregate("h_clean", F.lit(0.0), lambda a, v: a + v * v)
    prof = pairs.groupBy("run_id", "layer").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.avg(mean_sq_distance(F.col("h_clean"), F.col("h_adv"))).alias("mean_d"),
        F.sum(sq).alias("__sq"), F.sum(F.size("h_clean")).alias("__units"))
    scale = F.sqrt(F.col("__sq") / F.col("__units"))
    return prof.select("run_id", "layer", "pairs", "mean_d", scale.alias("scale"),
                       (F.col("mean_d") / (scale * scale + F.lit(1e-12))).alias("ratio"))


def _per_layer_d(acts: DataFrame) -> DataFrame:
    d, _ = pair_distance(acts)
    return d


def repulsion_loss(acts: DataFrame, margins=MARGINS_DEFAULT) -> DataFrame:
    """sum over layers of mean over pairs of max(margin - d, 0), per run.

    One margin per layer in layer order; a list of the wrong length or a null margin fails.
    """
    if margins is None or any(m is None for m in margins):
        raise ValueError("margins must be given and non-null")
    layers = sorted(r[0] for r in collect_bounded(acts.select("layer").distinct(), what="layers"))
    if len(margins) != len(layers):
        raise ValueError(f"{len(margins)} margins for {len(layers)} layers")
    mdf = acts.sparkSession.createDataFrame(
        [(l, float(m)) for l, m in zip(layers, margins)], "layer int, margin double")
    d = _per_layer_d(acts).join(F.broadcast(mdf), "layer")
    per_layer = d.groupBy("run_id", "layer").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.greatest(F.col("margin") - F.col("d"), F.lit(0.0))).alias("loss"))
    return per_layer.groupBy("run_id").agg(F.sum("pairs").cast("long").alias("pairs"),
                                           F.sum("loss").alias("repulsion_loss"))


def attraction_loss(acts: DataFrame) -> DataFrame:
    """sum over layers of mean pair distance, per run."""
    per_layer = _per_layer_d(acts).groupBy("run_id", "layer").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("d").alias("loss"))
    return per_layer.groupBy("run_id").agg(F.sum("pairs").cast("long").alias("pairs"),
                                           F.sum("loss").alias("attraction_loss"))


def activation_loss_by_model(acts: DataFrame, runs: DataFrame, meta: DataFrame) -> DataFrame:
    """The distance loss each run's model trains with: repulsion with its own margins for
    detector models, attraction for alignment models; null when the model has none.

    ``runs`` maps run_id to model_id. A margin list whose length differs from the run's
    number of layers, or that holds a null, fails the job.
    """
    m = broadcast_bounded(meta.select("model_id", "family", "use_act_loss", "act_margin"))
    d = _per_layer_d(acts).join(broadcast_bounded(runs), "run_id").join(m, "model_id")
    n_layers = F.size(F.col("act_margin"))
    margin = F.element_at(F.col("act_margin"), F.col("layer") + 1)
    term = (F.when(F.col("family") == "alignment", F.col("d"))
            .when(F.col("family") == "detector", F.greatest(margin - F.col("d"), F.lit(0.0))))
    per_layer = d.groupBy("run_id", "layer").agg(
        F.first("model_id").alias("model_id"), F.first("family").alias("family"),
        F.first("use_act_loss").alias("use_act_loss"), F.first("act_margin").alias("act_margin"),
        F.avg(term).alias("loss"))
    per_run = per_layer.groupBy("run_id").agg(
        F.first("model_id").alias("model_id"), F.first("family").alias("family"),
        F.first("use_act_loss").alias("use_act_loss"), F.first("act_margin").alias("act_margin"),
        F.count(F.lit(1)).alias("layers"), F.sum("loss").alias("loss"))
    bad = (F.col("family") == "detector") & F.col("use_act_loss") & F.col("act_margin").isNotNull() \
        & ((F.size("act_margin") != F.col("layers")) | F.exists("act_margin", lambda m: m.isNull()))
    active = F.col("use_act_loss") & ((F.col("family") == "alignment")
                                      | ((F.col("family") == "detector") & F.col("act_margin").isNotNull()))
    return per_run.select(
        "run_id",
        F.when(bad, F.raise_error(F.lit("act_margin needs one margin for each tap, none of them null")))
        .when(active, F.col("loss")).alias("act_loss"))


def natural_distances(acts: DataFrame, runs: DataFrame, meta: DataFrame) -> DataFrame:
    """max(mean d, 1e-8) per (run, layer) for runs of detector models with a repulsion loss."""
    rep = meta.where((F.col("family") == "detector") & F.col("use_act_loss")).select("model_id")
    keep = runs.join(broadcast_bounded(rep), "model_id").select("run_id")
    prof = layer_profile(acts).join(broadcast_bounded(keep), "run_id")
    return prof.select("run_id", "layer",
                       F.greatest(F.col("mean_d"), F.lit(DISTANCE_FLOOR)).alias("d_natural"))


def suggest_margins(natural: DataFrame, factor: float = 2.0) -> DataFrame:
    """factor * d_natural per run, listed in increasing layer order."""
    g = natural.groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("layer", "d_natural"))).alias("s"))
    return g.select("run_id", F.transform("s", lambda x: x["d_natural"] * F.lit(float(factor))).alias("margins"))


def activation_quality(acts: DataFrame) -> DataFrame:
    """Per (run, layer): rows, distinct rows, null activations, full pairs and orphans."""
    per = acts.groupBy("run_id", "layer", "row_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("is_adv") == 0).cast("int")).alias("c"),
        F.max((F.col("is_adv") == 1).cast("int")).alias("a"),
        F.max(((F.col("is_adv") == 0) & F.col("activation").isNull()).cast("int")).alias("cn"),
        F.max(((F.col("is_adv") == 1) & F.col("activation").isNull()).cast("int")).alias("an"))
    return per.groupBy("run_id", "layer").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum(F.col("c") + F.col("a")).cast("long").alias("distinct_rows"),
        F.sum(F.col("cn") + F.col("an")).cast("long").alias("null_rows"),
        F.count_if((F.col("c") == 1) & (F.col("a") == 1) & (F.col("cn") == 0) & (F.col("an") == 0))
        .cast("long").alias("pairs"),
        F.count_if((F.col("c") + F.col("a")) == 1).cast("long").alias("orphans"))
