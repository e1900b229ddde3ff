"""Saved-model jobs: validate, rebuild settings, align, score, tap, perturb, store, evaluate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.operators import attack_audit as A
from flowguard.operators import models as M
from flowguard.operators.explain import explain_predictions as explained
from flowguard.operators import robustness as R
from flowguard.operators.scored import _rates, _detector_select, _run_counts, with_flags
from flowguard.plans.common import Tables
from flowguard.session import collect_bounded, output_dir, run_dir, upsert_table, write_table
from flowguard.sources import catalog as C

log = logging.getLogger("flowguard")


def model_catalog_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of every saved model; invalid ones are written to a quarantine table."""
    t = Tables(spark, folder)
    flow_cols = t.raw_flows.columns
    check = C.check_catalog(t.meta, t.weights, t.model_features, flow_cols)
    C.quarantine_invalid(check, output_dir(spark, "model_quarantine"))
    return check


def config_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Training settings per model, warning about dropped and defaulted keys."""
    configs = C.rebuild_configs(Tables(spark, folder).meta)
    C.warn_configs(configs)
    return configs


def _feature_orders(t: Tables) -> dict[int, list[int]]:
    """Table positions of each model's features; models naming an absent feature are reported."""
    idx = {f: i for i, f in enumerate(S.FEATURES)}
    orders = {}
    for mid, fs in sorted(C.features_by_model(t.model_features).items()):
        missing = [f for _, f, _ in fs if f not in idx]
        if missing:
            log.error("model %s needs features absent from the data: %s", mid, missing)
            continue
        if extra := sorted(set(idx) - {f for _, f, _ in fs}):
            log.warning("model %s drops features it was not trained on: %s", mid, extra)
        orders[mid] = [idx[f] for _, f, _ in fs]
    return orders


def align_features(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.align_stage(t.split("test"), _feature_orders(t))


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Logits and predicted class of every distinct flow (train and test) per valid model."""
    t = Tables(spark, folder)
    return M.model_stage(t.prepared.prepared, t.models, "predict")


def layer_activations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.model_stage(t.split("test"), t.models, "activations")


def detector_logits(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.model_stage(t.split("test"), t.detector_models(), "detector_logits")


def score_from_saved(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """Score test flows with every valid saved model and merge them into the prediction table; return them.

    ``models`` is a folder of saved models, such as one that a training job wrote; else those of ``folder``.
    Models stored with their preparation need no training flows in the folder."""
    t = Tables(spark, folder, models)
    for r in collect_bounded(t.catalog_check.where(~F.col("valid")), what="model catalog"):
        log.warning("rejecting model %s: %s", r["model_id"], r["reason"])
    C.warn_configs(C.rebuild_configs(t.meta.where(F.col("model_id").isin(t.valid_ids))))
    scored = M.model_stage(t.test_rows, t.models, "score")
    scored = write_table(scored, run_dir(spark, "scored"))
    upsert_table(scored, output_dir(spark, "predictions"), ["model_id", "src", "id"])
    return scored


def model_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write one folder of tables per valid model; rewriting a model replaces its folder."""
    t = Tables(spark, folder)
    prep = t.prepared
    rows = []
    for mid in t.valid_ids:
        base = output_dir(spark, "models", f"model_id={mid}")
        parts = {
            "meta": t.meta.where(F.col("model_id") == mid),
            "weights": t.weights.where(F.col("model_id") == mid),
            "features": t.model_features.where(F.col("model_id") == mid),
            "vocabulary": prep.vocabulary,
            "statistics": prep.statistics,
        }
        for part, df in parts.items():
            df.coalesce(1).write.mode("overwrite").parquet(f"{base}/{part}")
            rows.append((mid, part, spark.read.parquet(f"{base}/{part}").count()))
    return spark.createDataFrame(rows, "model_id bigint, part string, rows bigint")


def _perturbed(t: Tables, attack: str, models=None) -> DataFrame:
    return M.model_stage(t.split("test"), t.models if models is None else models, "perturb", attack=attack)


def perturb_fgsm(spark: SparkSession, folder: str) -> DataFrame:
    return _perturbed(Tables(spark, folder), "fgsm").select("model_id", "src", "id", "label", "features_adv")


def perturb_uniform(spark: SparkSession, folder: str) -> DataFrame:
    return _perturbed(Tables(spark, folder), "uniform").select("model_id", "src", "id", "features_adv")


def project_linf(spark: SparkSession, folder: str) -> DataFrame:
    """One masked signed step from the random start, projected into the budget."""
    return _perturbed(Tables(spark, folder), "step").select("model_id", "src", "id", "label", "features_adv")


def perturb_pgd(spark: SparkSession, folder: str) -> DataFrame:
    return _perturbed(Tables(spark, folder), "pgd").select("model_id", "src", "id", "label", "features_adv")


def perturb_pgd_adaptive(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _perturbed(t, "pgd_adaptive", t.detector_models()) \
        .select("model_id", "src", "id", "label", "features_adv")


def perturb(spark: SparkSession, folder: str) -> DataFrame:
    """Perturb by each model's configured evaluation attack."""
    return _perturbed(Tables(spark, folder), "eval") \
        .select("model_id", "src", "id", "label", "attack", "features_adv")


def mix_clean_adv(spark: SparkSession, folder: str) -> DataFrame:
    return M.mix_clean_adv(_perturbed(Tables(spark, folder), "fgsm"))


def budget_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.budget_audit(_perturbed(t, "eval"), t.models)


def evaluate_copies(copies: DataFrame, meta: DataFrame) -> DataFrame:
    """Task metrics on clean and perturbed copies and detector metrics, per model."""
    counts = _run_counts(with_flags(copies, meta), group="model_id")
    return counts.select("model_id", "family", "threshold", *_rates("c_", "clean_"),
                         *_rates("a_", "adv_"), *_detector_select())


def evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Perturb test flows by each model's evaluation attack, score both copies and report."""
    t = Tables(spark, folder)
    copies = M.model_stage(t.split("test"), t.models, "copies", attack="eval")
    return evaluate_copies(copies, t.meta)


def category_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and attack category of the test flows: clean and perturbed accuracy under the
    model's evaluation attack, flipped share and detection rate of perturbed copies."""
    t = Tables(spark, folder)
    outcomes = M.model_stage(t.split("test"), t.models, "outcomes", attack="eval", carry=(S.STRATUM,))
    return R.category_robustness(outcomes, {k: m.threshold for k, m in t.models.items()})


def robustness_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and detection rate of each valid model on test flows as the budget of the
    one-step signed-gradient attack grows."""
    t = Tables(spark, folder)
    return R.robustness_curve(t.split("test"), t.models)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of the test flows sits from the training distribution."""
    return R.feature_drift(Tables(spark, folder).split("test"))


def attack_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """How well one-step copies of test flows made against each valid model fool every other one."""
    t = Tables(spark, folder)
    return A.attack_transfer(t.split("test"), t.models)


def attack_feasibility(spark: SparkSession, folder: str) -> DataFrame:
    """Features that one-step copies of test flows push out of the range of the training flows."""
    t = Tables(spark, folder)
    ranges = A.feature_ranges(t.prepared.prepared.where(F.col("split") != "test"))
    return A.attack_feasibility(t.split("test"), t.models, ranges, t.fitted.statistics)


def worst_case_evasion(spark: SparkSession, folder: str) -> DataFrame:
    """Caught intrusions that slip past each valid model when the attacker keeps whichever attack works."""
    t = Tables(spark, folder)
    return A.worst_case_evasion(t.split("test").where(F.col(S.LABEL) == 1), t.models)


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The three features that speak most for each valid model's prediction of each test flow."""
    t = Tables(spark, folder)
    return explained(t.split("test"), t.models)


# DuckDB SQL of the settings rebuild.
CONFIG_REBUILD_SQL = """
WITH m AS (SELECT model_id, config_json::JSON AS j, json_keys(config_json::JSON) AS k FROM model_meta
  WHERE family IN ('detector', 'alignment'))
SELECT model_id,
  coalesce((j->>'epochs')::INTEGER, 10) AS epochs, coalesce((j->>'batch_size')::INTEGER, 512) AS batch_size,
  coalesce((j->>'lr')::DOUBLE, 0.001) AS lr, coalesce((j->>'patience')::INTEGER, 5) AS patience,
  coalesce((j->>'min_delta')::DOUBLE, 0.0001) AS min_delta, coalesce((j->>'seed')::INTEGER, 42) AS seed,
  list_sort(list_filter(k, lambda x: NOT list_contains(['epochs', 'batch_size', 'lr', 'lr_det', 'lambda_det',
    'lambda_act', 'act_margin', 'task_loss_on_adv', 'threshold', 'seed', 'patience', 'min_delta', 'eps',
    'pgd_steps', 'pgd_alpha', 'pgd_evade_weight', 'hidden', 'n_classes', 'detach', 'detector_hidden',
    'use_act_loss'], x))) AS unknown_keys,
  list_sort(list_filter(['epochs', 'batch_size', 'lr', 'patience', 'min_delta', 'seed'],
    lambda x: NOT list_contains(k, x))) AS defaulted_keys
FROM m
"""


# DuckDB SQL of the catalog check and of the forward pass, in long form: one row
# per (model, flow, unit), each linear layer a join with its weight rows and a sum.

def _expected_tensors_sql() -> str:
    """(model_id, head, layer, param, n_rows, n_cols) every model's family needs."""
    det = [(0, 0, "gain", "f", "1"), (0, 0, "bias", "f", "1"), (0, 1, "weight", "2*h", "f"),
           (0, 1, "bias", "2*h", "1"), (0, 3, "weight", "h", "2*h"), (0, 3, "bias", "h", "1"),
           (0, 5, "weight", "t", "h"), (0, 5, "bias", "t", "1"), (0, 7, "weight", "2", "t"),
           (0, 7, "bias", "2", "1")]
    for head, w in ((1, "2*h"), (2, "t")):
        det += [(head, 0, "gain", w, "1"), (head, 0, "bias", w, "1"), (head, 1, "weight", "2*g", w),
                (head, 1, "bias", "2*g", "1"), (head, 3, "weight", "g", "2*g"), (head, 3, "bias", "g", "1"),
                (head, 5, "weight", "1", "g"), (head, 5, "bias", "1", "1")]
    ali = [(0, 0, "weight", "h", "f"), (0, 0, "bias", "h", "1"), (0, 2, "weight", "h", "h"),
           (0, 2, "bias", "h", "1"), (0, 4, "weight", "t", "h"), (0, 4, "bias", "t", "1"),
           (0, 6, "weight", "2", "t"), (0, 6, "bias", "2", "1")]

    def rows(family, specs):
        return "\n  UNION ALL ".join(
            f"SELECT model_id, {hd} AS head, {ly} AS layer, '{p}' AS param, {r} AS n_rows, {c} AS n_cols "
            f"FROM dims WHERE family = '{family}'" for hd, ly, p, r, c in specs)
    return rows("detector", det) + "\n  UNION ALL " + rows("alignment", ali)


CATALOG_CHECK_SQL = f"""
WITH dims AS (
  SELECT m.model_id, m.family, m.hidden AS h, m.detector_hidden AS g, m.last_width AS t,
    (SELECT count(*) FROM model_features f WHERE f.model_id = m.model_id) AS f
  FROM model_meta m),
need AS ({_expected_tensors_sql()}),
have AS (SELECT model_id, head, layer, param, count(*) AS n, min(r) AS r0, max(r) AS r1, min(c) AS c0, max(c) AS c1
  FROM model_weights GROUP BY ALL),
tensors AS (
  SELECT need.model_id, bool_or(have.n IS NULL) AS missing,
    bool_or(have.n IS NOT NULL AND (have.r0 <> 0 OR have.c0 <> 0 OR have.r1 <> n_rows - 1
      OR have.c1 <> n_cols - 1 OR have.n <> n_rows * n_cols)) AS bad
  FROM need LEFT JOIN have USING (model_id, head, layer, param) GROUP BY need.model_id),
absent AS (SELECT DISTINCT model_id FROM model_features
  WHERE feature NOT IN ({", ".join(f"'{f}'" for f in S.FEATURES)})),
checked AS (
  SELECT m.model_id,
    CASE WHEN m.family NOT IN ('detector', 'alignment') THEN 'unknown_family'
         WHEN t.missing THEN 'missing_tensor'
         WHEN t.bad THEN 'bad_shape'
         WHEN m.model_id IN (SELECT model_id FROM absent) THEN 'missing_feature' END AS reason
  FROM model_meta m LEFT JOIN tensors t USING (model_id))
SELECT model_id, reason IS NULL AS valid, reason FROM checked
"""


def _linear_sql(name: str, prev: str, head: int, layer: int) -> str:
    return f"""{name} AS (
  SELECT p.model_id, p.src, p.id, w.r AS i, sum(w.value * p.v) + b.value AS v
  FROM {prev} p
  JOIN model_weights w ON w.model_id = p.model_id AND w.head = {head} AND w.layer = {layer}
    AND w.param = 'weight' AND w.c = p.i
  JOIN model_weights b ON b.model_id = p.model_id AND b.head = {head} AND b.layer = {layer}
    AND b.param = 'bias' AND b.r = w.r
  GROUP BY p.model_id, p.src, p.id, w.r, b.value)"""


def _relu_sql(name: str, prev: str) -> str:
    return f"{name} AS (SELECT model_id, src, id, i, greatest(v, 0.0) AS v FROM {prev})"


def _layer_norm_sql(name: str, prev: str, head: int) -> str:
    return f"""{name}_m AS (SELECT model_id, src, id, avg(v) AS mu, var_pop(v) AS var FROM {prev} GROUP BY ALL),
{name} AS (SELECT x.model_id, x.src, x.id, x.i, (x.v - m.mu) / sqrt(m.var + 1e-5) * gw.value + bw.value AS v
  FROM {prev} x JOIN {name}_m m USING (model_id, src, id)
  JOIN model_weights gw ON gw.model_id = x.model_id AND gw.head = {head} AND gw.layer = 0
    AND gw.param = 'gain' AND gw.r = x.i
  JOIN model_weights bw ON bw.model_id = x.model_id AND bw.head = {head} AND bw.layer = 0
    AND bw.param = 'bias' AND bw.r = x.i)"""


def _network_sql(splits: str, final: str) -> str:
    """Prepared, aligned flows of ``splits`` through every valid model; ``final`` selects from
    d1..d7 (detector backbone), g0..g6 (alignment backbone) and k1, k2 (detector heads)."""
    from flowguard.plans.flow_jobs import _VOCAB
    enc = [f"coalesce((SELECT code FROM vocab WHERE feature = '{f}' AND value = coalesce(d.{f}, 'nan')), -1)::DOUBLE"
           f" AS {f}" if f in S.CATEGORICAL else f"d.{f}::DOUBLE AS {f}" for f in S.FEATURES]
    cols = ", ".join(S.FEATURES)
    steps = [
        "e AS (SELECT d.src, d.id, " + ", ".join(enc) + " FROM d)",
        f"long AS (SELECT src, id, feature, x FROM (UNPIVOT e ON {cols} INTO NAME feature VALUE x))",
        """stats AS (SELECT feature, avg(x) AS mean,
  CASE WHEN min(x) = max(x) THEN 1.0 ELSE stddev_pop(x) END AS scale FROM long WHERE src = 'train' GROUP BY feature)""",
        f"""z AS (SELECT l.src, l.id, l.feature, (l.x - s.mean) / s.scale AS x FROM long l JOIN stats s USING (feature)
  WHERE l.src IN ({splits}))""",
        "catalog AS (" + CATALOG_CHECK_SQL.strip() + ")",
        """a0 AS (SELECT f.model_id, z.src, z.id, f.pos AS i, z.x AS v
  FROM z JOIN model_features f ON f.feature = z.feature
  JOIN catalog c ON c.model_id = f.model_id AND c.valid)""",
        # Detector backbone: LayerNorm, Linear (tap 0), ReLU, Linear, ReLU, Linear (tap 1), ReLU, Linear.
        """det_in AS (SELECT a0.* FROM a0 JOIN model_meta m USING (model_id) WHERE m.family = 'detector')""",
        _layer_norm_sql("n0", "det_in", 0),
        _linear_sql("d1", "n0", 0, 1), _relu_sql("d2", "d1"), _linear_sql("d3", "d2", 0, 3),
        _relu_sql("d4", "d3"), _linear_sql("d5", "d4", 0, 5), _relu_sql("d6", "d5"),
        _linear_sql("d7", "d6", 0, 7),
        # Detector heads on the taps before ReLU: LayerNorm, Linear, ReLU, Linear, ReLU, Linear.
        _layer_norm_sql("k1n", "d1", 1), _linear_sql("k1a", "k1n", 1, 1), _relu_sql("k1b", "k1a"),
        _linear_sql("k1c", "k1b", 1, 3), _relu_sql("k1d", "k1c"), _linear_sql("k1", "k1d", 1, 5),
        _layer_norm_sql("k2n", "d5", 2), _linear_sql("k2a", "k2n", 2, 1), _relu_sql("k2b", "k2a"),
        _linear_sql("k2c", "k2b", 2, 3), _relu_sql("k2d", "k2c"), _linear_sql("k2", "k2d", 2, 5),
        # Alignment backbone: Linear, ReLU, Linear (tap 0), ReLU, Linear (tap 1), ReLU, Linear.
        """al_in AS (SELECT a0.* FROM a0 JOIN model_meta m USING (model_id) WHERE m.family = 'alignment')""",
        _linear_sql("g0", "al_in", 0, 0), _relu_sql("g1", "g0"), _linear_sql("g2", "g1", 0, 2),
        _relu_sql("g3", "g2"), _linear_sql("g4", "g3", 0, 4), _relu_sql("g5", "g4"),
        _linear_sql("g6", "g5", 0, 6),
        """out AS (SELECT model_id, src, id, list(v ORDER BY i) AS logits
  FROM (SELECT * FROM d7 UNION ALL SELECT * FROM g6) GROUP BY model_id, src, id)""",
    ]
    return _VOCAB + ",\n" + ",\n".join(steps) + "\n" + final


PREDICT_SQL = _network_sql("'train', 'test'", """
SELECT model_id, src, id, logits, (list_position(logits, list_max(logits)) - 1)::INTEGER AS prediction
FROM out""")

LAYER_ACTIVATIONS_SQL = _network_sql("'test'", """
SELECT model_id, src, id, layer::INTEGER AS layer, list(v ORDER BY i) AS activation
FROM (SELECT 0 AS layer, * FROM d1 UNION ALL SELECT 1, * FROM d5
      UNION ALL SELECT 0, * FROM g2 UNION ALL SELECT 1, * FROM g4)
GROUP BY model_id, src, id, layer""")

_HEADS = """, heads AS (SELECT model_id, src, id, list(v ORDER BY head) AS det_logits
  FROM (SELECT 1 AS head, * FROM k1 UNION ALL SELECT 2, * FROM k2) GROUP BY model_id, src, id)"""

DETECTOR_LOGITS_SQL = _network_sql("'test'", _HEADS + """
SELECT model_id, src, id, det_logits FROM heads""")

SCORE_FROM_SAVED_SQL = _network_sql("'test'", _HEADS + """,
scored AS (SELECT o.model_id, o.src, o.id, o.logits,
    (list_position(o.logits, list_max(o.logits)) - 1)::INTEGER AS prediction,
    CASE WHEN h.det_logits IS NOT NULL
      THEN list_avg(list_transform(h.det_logits, lambda q: 1.0 / (1.0 + exp(-q)))) END AS adv_score
  FROM out o LEFT JOIN heads h USING (model_id, src, id))
SELECT s.model_id, s.src, s.id, s.logits, s.prediction, s.adv_score,
  CASE WHEN s.adv_score IS NOT NULL THEN s.adv_score > coalesce(m.threshold, 0.5) END AS flagged
FROM scored s JOIN model_meta m USING (model_id)""")

FEATURE_DRIFT_SQL = _network_sql("'test'", """,
pos AS (SELECT * FROM (VALUES """ + ", ".join(f"('{f}', {i})" for i, f in enumerate(S.FEATURES)) + """) v(feature, pos))
SELECT z.feature, pos.pos, count(*) AS rows, avg(z.x) AS test_mean, stddev_pop(z.x) AS test_sd,
  abs(avg(z.x)) AS mean_shift
FROM z JOIN pos USING (feature) GROUP BY z.feature, pos.pos""")

# Standardized flows and their alignment to each model, from the same preparation steps as
# the forward-pass SQL above.
_POSITIONS = "pos AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{f}', {i})" for i, f in enumerate(S.FEATURES)) + ") v(feature, pos))"

SCALER_APPLY_SQL = _network_sql("'train', 'test'", ", " + _POSITIONS + """
SELECT z.src, z.id, list(z.x ORDER BY pos.pos) AS features FROM z JOIN pos USING (feature) GROUP BY z.src, z.id""")

ALIGN_FEATURES_SQL = _network_sql("'test'", """,
usable AS (SELECT model_id FROM model_features GROUP BY model_id
  HAVING bool_and(feature IN (SELECT feature FROM long)))
SELECT f.model_id, z.src, z.id, list(z.x ORDER BY f.pos) AS features
FROM z JOIN model_features f ON f.feature = z.feature JOIN usable USING (model_id)
GROUP BY f.model_id, z.src, z.id""")
