"""Training jobs: full-table loss gradient, epochs, fitting and margin search."""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.functions.columns import adv_score_mean
from flowguard.functions.network import parameters
from flowguard.functions.shipping import ship_package
from flowguard.operators import prepare as P
from flowguard.operators import train as T
from flowguard.operators.calibrate import best_from_scores, upsert_thresholds
from flowguard.operators.history import epoch_stats
from flowguard.operators.models import model_stage
from flowguard.plans.common import Tables
from flowguard.session import collect_bounded, run_dir, write_table
from flowguard.sources.catalog import catalog_entries

log = logging.getLogger("flowguard")

HISTORY_SCHEMA = (
    "model_id bigint, epoch int, batches bigint, rows bigint, task_loss double, det_loss double, "
    "act_loss double, task_clean_acc double, task_adv_acc double, det_clean_acc double, "
    "det_adv_acc double, val_task_clean_acc double, val_second_acc double, val_score double, "
    "kept boolean, stopped boolean")


def _label_counts(rows: DataFrame) -> dict[int, int]:
    return {r[0]: r[1] for r in collect_bounded(rows.groupBy("label").count(), what="labels")}


def loss_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient of each valid model's training loss over all training flows (train and val)."""
    t = Tables(spark, folder)
    rows = t.prepared.prepared.where(F.col("split") != "test")
    return T.loss_gradient(rows, t.models, _label_counts(rows))


BATCH_LOG = ("run_id bigint, epoch int, batch int, n_clean double, task_loss double, det_loss double, act_loss double, "
             "task_clean_correct double, task_adv_correct double, det_clean_correct double, det_adv_correct double")


def _epoch_stats(spark: SparkSession, log: list[dict]) -> DataFrame:
    """Statistics of each model's epochs from the log of their batches."""
    names = [part.split()[0] for part in BATCH_LOG.split(", ")]
    batches = spark.createDataFrame([tuple(row[c] for c in names) for row in log], BATCH_LOG)
    return epoch_stats(batches).withColumnRenamed("run_id", "model_id")


def train_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of each valid model from its saved weights; epoch statistics."""
    t = Tables(spark, folder)
    runs = {mid: (m, None, T.TrainSettings.for_model(m)) for mid, m in t.models.items()}
    batch_size = min((settings.batch_size for _, _, settings in runs.values()), default=512)
    data = T.deal_batches(t.split("train"), batch_size=batch_size)
    _, log = T.train_epochs(data, runs, 0)
    data.release()
    return _epoch_stats(spark, log)


def fit_many(data: T.Batches, val_rows: DataFrame, starts: dict) -> tuple[dict, DataFrame]:
    """Train several models side by side, each with its own early stopping and best weights.

    An epoch is one pass over the training rows and one over the validation rows, for all models that
    are still running. ``starts`` maps a model id to (start model, settings).
    Returns ({model id: best model}, history of the epochs).
    """
    runs = {mid: (model, None, settings) for mid, (model, settings) in starts.items()}
    best = {mid: model for mid, (model, _) in starts.items()}
    stoppers = {mid: T.EarlyStopper(settings.patience, settings.min_delta) for mid, (_, settings) in starts.items()}
    log, checks, epoch = [], [], 0
    kept = T.validation_rows(val_rows)
    while runs := {mid: run for mid, run in runs.items() if epoch < run[2].epochs}:
        trained, batches = T.train_epochs(data, runs, epoch)
        log += batches
        found = T.validation_counts_many(kept, {mid: (trained[mid][0], run[2].attack, run[2].seed) for mid, run in runs.items()})
        for mid, (_, _, settings) in list(runs.items()):
            clean, second = found[mid]["task_clean_acc"], found[mid]["second_acc"]
            improved, stopped = stoppers[mid].update(epoch, clean, second)
            if improved:
                best[mid] = trained[mid][0]
            checks.append((mid, epoch, clean, second, (clean + second) / 2, stopped))
            runs[mid] = (*trained[mid], settings)
            if stopped:
                del runs[mid]
        epoch += 1
    data.release()
    kept.unpersist()
    spark = val_rows.sparkSession
    checked = spark.createDataFrame([(*c[:5], c[1] == stoppers[c[0]].kept, c[5]) for c in checks], (
        "model_id bigint, epoch int, val_task_clean_acc double, val_second_acc double, val_score double, "
        "kept boolean, stopped boolean"))
    history = checked.join(_epoch_stats(spark, log), ["model_id", "epoch"], "left")
    return best, history.select([part.split()[0] for part in HISTORY_SCHEMA.split(", ")])


def save_models(models: dict, meta: DataFrame, features: DataFrame, fitted: P.FittedPreparation, val_rows: DataFrame, path: str) -> None:
    """Write trained models as a folder that scoring jobs read like any other saved models.

    ``meta`` and ``features`` are the models' catalog entries; settings come from the models. A detector's
    threshold is the best one on the validation rows. The vocabulary and scaling statistics go with the
    models, so that they can score flows without the training data.
    """
    spark, ids = val_rows.sparkSession, list(models)
    columns, meta = meta.columns, meta.where(F.col("model_id").isin(ids))
    if detectors := {mid: m for mid, m in models.items() if m.network.has_detectors}:
        copies = model_stage(val_rows, detectors, "copies", attack="train")
        scores = copies.select("model_id", "is_adv", adv_score_mean("det_logits").alias("adv_score"))
        meta = upsert_thresholds(meta, best_from_scores(scores, "model_id"))
    configs = spark.createDataFrame([(mid, json.dumps(m.config)) for mid, m in models.items()], "model_id long, config_json string")
    meta = meta.drop("config_json").join(F.broadcast(configs), "model_id").select(*columns)
    tensors = [(mid, *key, p.size // p.shape[0], p.reshape(-1).tolist()) for mid, m in models.items() for key, p in parameters(m.network).items()]
    weights = (spark.createDataFrame(tensors, "model_id long, head int, layer int, param string, width int, total array<double>")
               .select("*", F.posexplode("total").alias("place", "value"))
               .select("model_id", "head", "layer", "param", F.expr("int(place div width)").alias("r"), F.expr("place % width").alias("c"), "value"))
    write_table(weights, f"{path}/model_weights.parquet")
    write_table(features.where(F.col("model_id").isin(ids)), f"{path}/model_features.parquet")
    write_table(fitted.vocabulary.to_frame(spark), f"{path}/vocabulary.parquet")
    write_table(fitted.statistics.to_frame(spark), f"{path}/statistics.parquet")
    write_table(meta, f"{path}/model_meta.parquet")


def release_detector(spark: SparkSession, folder: str, out: str | None = None, **settings) -> DataFrame:
    """Train a detector from settings alone, store it with all it needs, and score the test flows with it.

    ``settings`` replace the defaults of a saved model's configuration, such as ``epochs`` or ``hidden``.
    The model kept is that of the best validated epoch. It is stored in ``out``, a new folder unless given,
    with its threshold, preparation and the statistics of its epochs, and read from there for scoring.
    """
    t = Tables(spark, folder)
    model = T.new_model(1, settings)
    train, val, run = t.split("train"), t.split("val"), T.TrainSettings.for_model(model)
    best, history = fit_many(T.deal_batches(train, batch_size=run.batch_size), val, {model.model_id: (model, run)})
    out = out or run_dir(spark, "released")
    write_table(history, f"{out}/history.parquet")
    save_models(best, *catalog_entries(spark, best), t.fitted, val, out)
    log.info("the released model is in %s", out)
    return score_release(spark, folder, out)


def score_release(spark: SparkSession, folder: str, released: str) -> DataFrame:
    """Score the test flows of a folder, which need not hold training flows, with a released model."""
    stored = Tables(spark, folder, released)
    scored = model_stage(stored.test_rows, stored.models, "score", carry=(S.LABEL,))
    (model,) = stored.models.values()
    return scored.select("src", "id", F.col(S.LABEL).cast("int").alias(S.LABEL), "prediction", "adv_score", F.lit(float(model.threshold)).alias("threshold"), "flagged")


DEFENCES = {"detector_repulsion": ("detector", True), "detector": ("detector", False), "alignment": ("alignment", True)}


def defence_benchmark(spark: SparkSession, folder: str, out: str | None = None, **settings) -> DataFrame:
    """Train the three defences side by side on the same flows and compare them on clean and attacked test flows.

    The defences are detectors with repulsion loss, detectors alone, and alignment by attraction loss. Their
    best epochs are stored in ``out``, a new folder unless given, with thresholds chosen on validation rows and
    the history of all epochs, and are read from there for the comparison. Test copies are made by PGD against
    each model itself. ``missed_share`` is the share of attacked intrusions that pass as benign and unflagged.
    """
    t = Tables(spark, folder)
    models = {i: T.new_model(i, settings | {"use_act_loss": apart}, family) for i, (family, apart) in enumerate(DEFENCES.values(), 1)}
    starts = {i: (m, T.TrainSettings.for_model(m)) for i, m in models.items()}
    val = t.split("val")
    best, history = fit_many(T.deal_batches(t.split("train"), batch_size=starts[1][1].batch_size), val, starts)
    out = out or run_dir(spark, "defences")
    names = spark.createDataFrame(list(enumerate(DEFENCES, 1)), "model_id long, defence string")
    write_table(history.join(F.broadcast(names), "model_id"), f"{out}/history.parquet")
    save_models(best, *catalog_entries(spark, best), t.fitted, val, out)
    log.info("the trained defences are in %s", out)
    stored = Tables(spark, folder, out)
    outcomes = model_stage(stored.test_rows, stored.models, "outcomes", attack="pgd")
    thresholds = stored.meta.select("model_id", F.when(F.col("family") == "detector", F.col("threshold")).alias("threshold"))
    share = lambda condition: F.avg(condition.cast("double"))
    clean_flag, adv_flag = (F.col(score) > F.col("threshold") for score in ("clean_score", "adv_score"))
    missed = (F.col("adv_prediction") == 0) & ~F.coalesce(adv_flag, F.lit(False))
    return (outcomes.join(F.broadcast(thresholds.join(names, "model_id")), "model_id").groupBy("defence", "threshold")
            .agg(F.count(F.lit(1)).alias("rows"), share(F.col("clean_prediction") == F.col("label")).alias("clean_accuracy"),
                 share(F.col("adv_prediction") == F.col("label")).alias("adv_accuracy"), share(~clean_flag).alias("tnr"),
                 share(adv_flag).alias("tpr"), share(F.when(F.col("label") == 1, missed)).alias("missed_share"))
            .select("defence", "rows", "threshold", "clean_accuracy", "adv_accuracy", "tnr", "tpr", "missed_share"))


UNSEEN_SCHEMA = "category string, flows bigint, recall_known double, recall_unseen double, false_alarm_share double"


def _caught_without(t: Tables, category: str | None, settings: dict, at_once: int) -> dict:
    """Train a classifier without the intrusions of a category; (flows, predicted intrusions) of the test
    flows of every category's intrusions, and of all benign ones under None. ``at_once`` of these run side by side."""
    own = P.canonical_text(S.STRATUM)
    left_out = F.lit(False) if category is None else F.coalesce((own == category) & (F.col(S.LABEL) == 1), F.lit(False))
    flows = t.flows.where((F.col(S.SOURCE) == S.TEST_SRC) | ~left_out)
    fitted = P.FittedPreparation(*P.fit_features(flows), t.fitted.cutoffs)
    rows = P.apply_preparation(flows, fitted)
    model = T.new_model(1, settings, "alignment")
    run = T.TrainSettings.for_model(model)
    data = T.deal_batches(rows.where("split = 'train'"), batch_size=run.batch_size, at_once=at_once)
    best, _ = fit_many(data, rows.where("split = 'val'"), {1: (model, run)})
    test = rows.where("split = 'test'").withColumn("category", F.when(F.col(S.LABEL) == 1, own)) \
        .where((F.col(S.LABEL) == 0) | F.col("category").isNotNull())
    found = model_stage(test, best, "score", carry=("category",)).groupBy("category") \
        .agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == 1))
    return {name: (n, caught) for name, n, caught in collect_bounded(found, what="attack categories")}


def unseen_attacks(spark: SparkSession, folder: str, at_once: int = 4, **settings) -> DataFrame:
    """How many flows of each attack category a classifier catches that never saw the category in training.

    For each category with intrusions among both training and test flows, a classifier is trained without
    them: vocabulary, scaling, training and validation rows all lack them. ``recall_unseen`` is its recall of
    the category and ``false_alarm_share`` its share of benign flows taken for intrusions; ``recall_known``
    is the recall of a classifier trained on everything. Spellings that differ by case or white space around
    them are one category; flows without one count for none. ``at_once`` models train at the same time.
    """
    t = Tables(spark, folder)
    ship_package(spark)
    found = t.flows.where((F.col(S.LABEL) == 1) & F.col(S.STRATUM).isNotNull()).groupBy(P.canonical_text(S.STRATUM).alias("category")) \
        .agg(F.count_distinct(S.SOURCE).alias("files")).where("files = 2").select("category")
    categories = sorted(r[0] for r in collect_bounded(found, what="attack categories"))
    if not categories:
        return spark.createDataFrame([], UNSEEN_SCHEMA)
    t.fitted  # fitted once, before the threads share it
    at_once = min(at_once, len(categories) + 1)
    with ThreadPoolExecutor(at_once) as pool:
        known, *without = pool.map(inheritable_thread_target(spark)(lambda c: _caught_without(t, c, settings, at_once)), [None, *categories])
    share = lambda counts: counts[1] / counts[0] if counts[0] else None
    return spark.createDataFrame([(c, known[c][0], share(known[c]), share(caught[c]), share(caught.get(None, (0, 0))))
                                  for c, caught in zip(categories, without)], UNSEEN_SCHEMA)


def _fit_family(spark: SparkSession, folder: str, family: str, out: str | None, changes: dict) -> DataFrame:
    t = Tables(spark, folder)
    train, val = t.split("train"), t.split("val")
    starts = {}
    for mid, m in t.models.items():
        if m.family != family:
            continue
        settings = T.TrainSettings.for_model(m, **changes)
        starts[mid] = (T.fresh_model(m, settings.seed), settings)
    if not starts:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    batch_size = min(settings.batch_size for _, settings in starts.values())
    best, history = fit_many(T.deal_batches(train, batch_size=batch_size), val, starts)
    out = out or run_dir(spark, f"fitted_{family}")
    kept = {name: value for name, value in changes.items() if name in S.CONFIG_KEYS}
    best = {mid: replace(m, config=m.config | kept) for mid, m in best.items()}
    save_models(best, t.meta, t.model_features, t.fitted, val, out)
    log.info("trained models are in %s", out)
    return history


def fit_detector(spark: SparkSession, folder: str, out: str | None = None, **changes) -> DataFrame:
    """Train every valid detector-family configuration (with or without repulsion).

    The models are saved in ``out``, a new folder unless given, which ``score_from_saved`` can read.
    ``changes`` replace settings of the models, such as ``epochs``."""
    return _fit_family(spark, folder, "detector", out, changes)


def fit_alignment(spark: SparkSession, folder: str, out: str | None = None, **changes) -> DataFrame:
    """Train every valid alignment-family configuration (attraction loss, task on both copies).

    ``out`` and ``changes`` are as for ``fit_detector``."""
    return _fit_family(spark, folder, "alignment", out, changes)


def select_margins(spark: SparkSession, folder: str, factors=(1.0, 2.0, 5.0), search_epochs: int = 3,
                   warmup_epochs: int = 3, probe_size: int = 2048) -> DataFrame:
    """Margin search for each valid repulsion model: warm up a fresh model without the distance
    loss on probe rows, measure natural distances, train one candidate per factor from the same
    start, and keep the best validation score (the first listed factor wins ties)."""
    t = Tables(spark, folder)
    train, val = t.split("train"), t.split("val")
    bases = {mid: T.TrainSettings.for_model(m) for mid, m in t.models.items()}
    chosen = {mid: m for mid, m in t.models.items() if m.family == "detector" and bases[mid].act == "repulsion"}
    out = []
    if not chosen:
        return spark.createDataFrame(out, "model_id bigint, cand_pos int, factor double, margins array<double>, "
                                          "base_distances array<double>, score double, is_best boolean")
    batch_size = min(bases[mid].batch_size for mid in chosen)
    data = T.deal_batches(train, batch_size=batch_size)
    probe = T.deal_batches(P.head_sample(train, k=probe_size), data.class_weights, batch_size)
    # Warm-up of every model on the probe rows without the distance loss, side by side.
    warm_settings = {mid: replace(bases[mid], epochs=warmup_epochs, act=None, lambda_act=0.0) for mid in chosen}
    runs = {mid: (T.fresh_model(m, bases[mid].seed), None, warm_settings[mid]) for mid, m in chosen.items()}
    for epoch in range(warmup_epochs):
        trained, _ = T.train_epochs(probe, runs, epoch)
        runs = {mid: (*trained[mid], warm_settings[mid]) for mid in chosen}
    probe.release()
    base_d = {mid: T.natural_distances(probe.rows, runs[mid][0], seed=bases[mid].seed) for mid in chosen}
    # One candidate per (model, factor), all trained from the same start in the same passes.
    cand_settings, cands = {}, {}
    for mid, m in chosen.items():
        for pos, factor in enumerate(factors):
            margins = tuple(factor * x for x in base_d[mid])
            cand_settings[(mid, pos)] = replace(bases[mid], epochs=search_epochs, margins=margins,
                                                patience=search_epochs + 1)
            cands[(mid, pos)] = (T.fresh_model(m, bases[mid].seed), None, cand_settings[(mid, pos)])
    for epoch in range(search_epochs):
        trained, _ = T.train_epochs(data, cands, epoch)
        cands = {k: (*trained[k], cand_settings[k]) for k in cands}
    data.release()
    vals = T.validation_counts_many(T.validation_rows(val), {k: (cands[k][0], "train", bases[k[0]].seed) for k in cands})
    for mid in chosen:
        rows = []
        for pos, factor in enumerate(factors):
            v = vals[(mid, pos)]
            rows.append((mid, pos, float(factor), [float(x) for x in cand_settings[(mid, pos)].margins],
                         [float(x) for x in base_d[mid]], (v["task_clean_acc"] + v["second_acc"]) / 2))
        best = max(range(len(rows)), key=lambda i: (rows[i][5], -i))
        out += [c + (i == best,) for i, c in enumerate(rows)]
    return spark.createDataFrame(out, "model_id bigint, cand_pos int, factor double, margins array<double>, "
                                      "base_distances array<double>, score double, is_best boolean")
