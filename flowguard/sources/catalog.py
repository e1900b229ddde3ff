"""Saved-model catalog: layer layouts, validation, settings rebuild and loading.

A saved model is three tables: ``model_meta`` (one row per model), ``model_weights`` (one row
per parameter entry) and ``model_features`` (feature order and perturbation mask). Catalogs
are bounded by model size, not data size; loading collects one array for each tensor and
broadcasts the result to executors.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.functions.network import Layer, Network, Sequential
from flowguard.session import collect_bounded

log = logging.getLogger("flowguard")


def backbone_layout(family: str, n_features: int, hidden: int, last_width: int, n_classes: int = 2):
    """[(kind, in, out)] of the backbone and the tap layer indices.

    Detector: LayerNorm(F), Linear(F,2h) tap, ReLU, Linear(2h,h), ReLU, Linear(h,t) tap, ReLU,
    Linear(t,C). Alignment: Linear(F,h), ReLU, Linear(h,h) tap, ReLU, Linear(h,t) tap, ReLU,
    Linear(t,C). Taps read the linear output before its ReLU.
    """
    f, h, t, c = n_features, hidden, last_width, n_classes
    if family == "detector":
        return ([("ln", f, f), ("linear", f, 2 * h), ("relu", 0, 0), ("linear", 2 * h, h),
                 ("relu", 0, 0), ("linear", h, t), ("relu", 0, 0), ("linear", t, c)], (1, 5))
    if family == "alignment":
        return ([("linear", f, h), ("relu", 0, 0), ("linear", h, h), ("relu", 0, 0),
                 ("linear", h, t), ("relu", 0, 0), ("linear", t, c)], (2, 4))
    raise ValueError(f"unknown model family {family!r}")


def own_layout(n_features: int, widths: list[int], layer_norm: bool = True, n_classes: int = 2):
    """[(kind, in, out)] of a backbone with hidden layers of the given widths, and the index of each one."""
    layers, taps, width = [("ln", n_features, n_features)] if layer_norm else [], [], n_features
    for hidden in widths:
        taps.append(len(layers))
        layers += [("linear", width, hidden), ("relu", 0, 0)]
        width = hidden
    return [*layers, ("linear", width, n_classes)], tuple(taps)


def head_layout(width: int, det_hidden: int):
    """Detector head on a tap of the given width: LN, Linear(w,2g), ReLU, Linear(2g,g), ReLU, Linear(g,1)."""
    g = det_hidden
    return [("ln", width, width), ("linear", width, 2 * g), ("relu", 0, 0), ("linear", 2 * g, g),
            ("relu", 0, 0), ("linear", g, 1)]


def expected_tensors(family: str, n_features: int, hidden: int, det_hidden, last_width: int):
    """[(head, layer, param, rows, cols)] every model of this shape must hold."""
    layout, taps = backbone_layout(family, n_features, hidden, last_width)
    seqs = [layout]
    if family == "detector":
        seqs += [head_layout(layout[i][2], det_hidden) for i in taps]
    out = []
    for head, seq in enumerate(seqs):
        for i, (kind, n_in, n_out) in enumerate(seq):
            if kind == "linear":
                out += [(head, i, "weight", n_out, n_in), (head, i, "bias", n_out, 1)]
            elif kind == "ln":
                out += [(head, i, "gain", n_out, 1), (head, i, "bias", n_out, 1)]
    return out


def check_catalog(meta: DataFrame, weights: DataFrame, features: DataFrame,
                  flow_columns: list[str]) -> DataFrame:
    """One row per model: valid, or the first failing reason among unknown_family,
    missing_tensor, bad_shape and missing_feature (checked in that order)."""
    spark = meta.sparkSession
    n_feat = {r[0]: r[1] for r in collect_bounded(
        features.groupBy("model_id").agg(F.countDistinct("pos")), what="model features")}
    rows = []
    for m in collect_bounded(meta.select("model_id", "family", "hidden", "detector_hidden", "last_width"),
                             what="model catalog"):
        if m["family"] not in S.FAMILIES:
            continue
        for head, layer, param, r, c in expected_tensors(
                m["family"], n_feat.get(m["model_id"], 0), m["hidden"], m["detector_hidden"], m["last_width"]):
            rows.append((m["model_id"], head, layer, param, r, c))
    expected = spark.createDataFrame(
        rows, "model_id long, head int, layer int, param string, exp_r int, exp_c int")
    actual = weights.groupBy("model_id", "head", "layer", "param").agg(
        F.count(F.lit(1)).alias("n"), F.min("r").alias("r0"), F.max("r").alias("r1"),
        F.min("c").alias("c0"), F.max("c").alias("c1"))
    cmp = expected.join(actual, ["model_id", "head", "layer", "param"], "left")
    shape_ok = ((F.col("r0") == 0) & (F.col("r1") == F.col("exp_r") - 1) & (F.col("c0") == 0)
                & (F.col("c1") == F.col("exp_c") - 1) & (F.col("n") == F.col("exp_r") * F.col("exp_c")))
    tensor = cmp.groupBy("model_id").agg(
        F.count_if(F.col("n").isNull()).alias("missing"),
        F.count_if(F.col("n").isNotNull() & ~shape_ok).alias("bad"))
    known = set(flow_columns)
    feats = features.withColumn("known", F.col("feature").isin(list(known)))
    feat = feats.groupBy("model_id").agg(F.count_if(~F.col("known")).alias("absent"))
    out = (meta.select("model_id", "family").join(tensor, "model_id", "left")
           .join(feat, "model_id", "left"))
    reason = (F.when(~F.col("family").isin(*S.FAMILIES) | F.col("family").isNull(), F.lit("unknown_family"))
              .when(F.coalesce(F.col("missing"), F.lit(0)) > 0, F.lit("missing_tensor"))
              .when(F.coalesce(F.col("bad"), F.lit(0)) > 0, F.lit("bad_shape"))
              .when(F.coalesce(F.col("absent"), F.lit(1)) > 0, F.lit("missing_feature")))
    return out.select("model_id", reason.isNull().alias("valid"), reason.alias("reason"))


def quarantine_invalid(check: DataFrame, path: str) -> DataFrame:
    """Write the invalid models and their reasons; a rerun replaces the table."""
    bad = check.where(~F.col("valid"))
    bad.write.mode("overwrite").parquet(path)
    return check.sparkSession.read.parquet(path)


# ---------------------------------------------------------------------------------------
# Stored settings
# ---------------------------------------------------------------------------------------

REBUILT = ("epochs", "batch_size", "lr", "patience", "min_delta", "seed")


def rebuild_configs(meta: DataFrame) -> DataFrame:
    """Training settings per detector or alignment model from its stored JSON.

    Unknown keys (case-sensitive) are listed and dropped; absent ones among epochs,
    batch_size, lr, patience, min_delta and seed take their defaults and are listed.
    """
    m = F.from_json(F.col("config_json"), "map<string,string>")
    known = F.array(*[F.lit(k) for k in S.CONFIG_KEYS])
    keys = F.map_keys(F.col("__m"))
    rebuilt = {k: F.coalesce(F.col("__m")[k].cast("int" if k in ("epochs", "batch_size", "patience", "seed")
                                                  else "double"),
                             F.lit(S.DEFAULTS[k]))
               for k in REBUILT}
    return (meta.where(F.col("family").isin(*S.FAMILIES)).withColumn("__m", m)
            .select("model_id",
                    rebuilt["epochs"].cast("int").alias("epochs"),
                    rebuilt["batch_size"].cast("int").alias("batch_size"),
                    rebuilt["lr"].cast("double").alias("lr"),
                    rebuilt["patience"].cast("int").alias("patience"),
                    rebuilt["min_delta"].cast("double").alias("min_delta"),
                    rebuilt["seed"].cast("int").alias("seed"),
                    F.array_sort(F.filter(keys, lambda k: ~F.array_contains(known, k))).alias("unknown_keys"),
                    F.array_sort(F.filter(F.array(*[F.lit(k) for k in REBUILT]),
                                          lambda k: ~F.array_contains(keys, k))).alias("defaulted_keys")))


def warn_configs(configs: DataFrame) -> None:
    """Log a warning per model with dropped or defaulted settings (one row per model)."""
    for r in collect_bounded(configs.select("model_id", "unknown_keys", "defaulted_keys"), what="configs"):
        if r["unknown_keys"]:
            log.warning("model %s: dropping unknown settings %s", r["model_id"], r["unknown_keys"])
        if r["defaulted_keys"]:
            log.warning("model %s: defaulting absent settings %s", r["model_id"], r["defaulted_keys"])


# ---------------------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------------------

@dataclass
class SavedModel:
    """A validated model ready to broadcast: network, feature order, mask and attack settings."""

    model_id: int
    network: Network
    features: list[str]
    mask: np.ndarray
    threshold: float
    eps: float
    pgd_steps: int
    pgd_alpha: float
    evade_weight: float
    train_attack: str
    eval_attack: str
    use_act_loss: bool
    act_margin: tuple[float, ...] | None
    config: dict

    @property
    def family(self) -> str:
        return self.network.family


def _build(seq_layout, tensors: dict, head: int) -> Sequential:
    layers = []
    for i, (kind, n_in, n_out) in enumerate(seq_layout):
        if kind == "relu":
            layers.append(Layer("relu"))
        elif kind == "linear":
            layers.append(Layer("linear", tensors[(head, i, "weight")].reshape(n_out, n_in),
                                tensors[(head, i, "bias")].reshape(n_out)))
        else:
            layers.append(Layer("ln", tensors[(head, i, "gain")].reshape(n_out),
                                tensors[(head, i, "bias")].reshape(n_out)))
    return Sequential(layers)


def network_of(family: str, layout: list, taps: tuple[int, ...], det_hidden: int | None, tensors: dict) -> Network:
    """A network from its layers' tensors, with a detector head on each tap unless ``det_hidden`` is None."""
    heads = [] if det_hidden is None else [_build(head_layout(layout[i][2], det_hidden), tensors, k + 1) for k, i in enumerate(taps)]
    return Network(family, _build(layout, tensors, 0), taps, heads)


def network_from_tensors(family: str, n_features: int, hidden: int, det_hidden, last_width: int,
                         tensors: dict) -> Network:
    layout, taps = backbone_layout(family, n_features, hidden, last_width)
    return network_of(family, layout, taps, det_hidden if family == "detector" else None, tensors)


def features_by_model(features: DataFrame) -> dict[int, list]:
    """(pos, feature, mask) of every model, in order."""
    entries = features.groupBy("model_id").agg(F.array_sort(F.collect_list(F.struct("pos", "feature", "mask"))).alias("entries"))
    return {r["model_id"]: [tuple(e) for e in r["entries"]] for r in collect_bounded(entries, what="model catalog")}


def load_models(meta: DataFrame, weights: DataFrame, features: DataFrame,
                model_ids: list[int]) -> dict[int, SavedModel]:
    """Load the given (validated) models onto the driver, one array for each tensor."""
    if not model_ids:
        return {}
    entries = F.array_sort(F.collect_list(F.struct("r", "c", "value")))
    rows = (weights.where(F.col("model_id").isin(model_ids)).groupBy("model_id", "head", "layer", "param")
            .agg((F.max("r") + 1).alias("height"), entries.alias("e"))
            .select("model_id", "head", "layer", "param", "height", F.col("e.value").alias("values")))
    tensors: dict[int, dict] = {}
    for r in rows.toLocalIterator():
        array = np.array(r["values"], dtype=float).reshape(r["height"], -1)
        tensors.setdefault(r["model_id"], {})[r["head"], r["layer"], r["param"]] = array
    feats = features_by_model(features.where(F.col("model_id").isin(model_ids)))
    out = {}
    for m in collect_bounded(meta.where(F.col("model_id").isin(model_ids)), what="model catalog"):
        mid = m["model_id"]
        order = feats[mid]
        net = network_from_tensors(m["family"], len(order), m["hidden"], m["detector_hidden"],
                                   m["last_width"], tensors[mid])
        try:
            config = json.loads(m["config_json"] or "{}")
        except ValueError:
            config = {}
        eps = m["eps"] if m["eps"] is not None else S.DEFAULTS["eps"]
        out[mid] = SavedModel(
            model_id=mid, network=net, features=[f for _, f, _ in order],
            mask=np.array([k for _, _, k in order], dtype=float),
            threshold=m["threshold"] if m["threshold"] is not None else S.DEFAULTS["threshold"],
            eps=eps, pgd_steps=m["pgd_steps"] if m["pgd_steps"] is not None else S.DEFAULTS["pgd_steps"],
            pgd_alpha=m["pgd_alpha"] if m["pgd_alpha"] is not None else eps / 4,
            evade_weight=m["evade_weight"] if m["evade_weight"] is not None else S.DEFAULTS["pgd_evade_weight"],
            train_attack=m["train_attack"] or "pgd", eval_attack=m["eval_attack"] or "pgd",
            use_act_loss=bool(m["use_act_loss"]),
            act_margin=tuple(m["act_margin"]) if m["act_margin"] is not None else None,
            config=config)
    return out


def catalog_entries(spark, models: dict[int, SavedModel]) -> tuple[DataFrame, DataFrame]:
    """The rows of ``model_meta`` and ``model_features`` that describe these models."""
    meta, features, now = [], [], dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for mid, m in models.items():
        layers, detector = m.network.backbone.layers, m.family == "detector"
        meta.append((mid, m.family, m.use_act_loss, layers[3 if detector else 0].weight.shape[0], m.network.heads[0].layers[3].weight.shape[0] if detector else None,
                     layers[m.network.taps[1]].weight.shape[0], float(m.threshold), float(m.eps), m.pgd_steps, float(m.pgd_alpha), float(m.evade_weight),
                     m.train_attack, m.eval_attack, list(m.act_margin) if m.act_margin else None, json.dumps(m.config), now))
        features += [(mid, i, f, float(k)) for i, (f, k) in enumerate(zip(m.features, m.mask))]
    return (spark.createDataFrame(meta, "model_id long, family string, use_act_loss boolean, hidden int, detector_hidden int, last_width int, threshold double, "
                                        "eps double, pgd_steps int, pgd_alpha double, evade_weight double, train_attack string, eval_attack string, "
                                        "act_margin array<double>, config_json string, saved_at timestamp_ntz"),
            spark.createDataFrame(features, "model_id long, pos int, feature string, mask double"))


def valid_model_ids(check: DataFrame, families=S.FAMILIES) -> list[int]:
    return sorted(r[0] for r in collect_bounded(check.where(F.col("valid")).select("model_id"),
                                                what="model catalog"))
