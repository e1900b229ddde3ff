"""Jobs over scorer and trainer logs: scores, alerts, metrics, losses, calibration, history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators import activations as A
from flowguard.operators import calibrate as Cal
from flowguard.operators import distributions as D
from flowguard.operators import history as H
from flowguard.operators import scored as Sc
from flowguard.operators.blind_spots import blind_spots as find_blind_spots
from flowguard.operators.scored import task_loss as _task_loss
from flowguard.plans.common import Tables
from flowguard.session import output_dir, run_dir, upsert_table, write_table
from flowguard.sources.logs import run_models


def adv_score(spark: SparkSession, folder: str) -> DataFrame:
    return Sc.adv_scores(Tables(spark, folder).scored)


def flag_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flags of every distinct scored row; the alerts are written to the shared folder."""
    t = Tables(spark, folder)
    flags = Sc.flag_rows(t.scored, t.meta)
    Sc.write_alerts(flags, output_dir(spark, "alerts"))
    return flags


def pair_clean_adv(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and perturbed copies side by side; orphans go to a quarantine table."""
    pairs, orphans = Sc.pair_scored(Tables(spark, folder).scored)
    base = run_dir(spark, "scored_pairs")
    n = Sc.write_pairs(pairs, orphans, base)
    if n:
        logging.getLogger("flowguard").warning("%d scored rows have no partner copy", n)
    return spark.read.parquet(f"{base}/pairs")


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Sc.binary_metrics(Tables(spark, folder).scored)


def detector_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Sc.detector_metrics(t.scored, t.meta)


def scoring_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Sc.scoring_summary(t.scored, t.meta)


def task_loss(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _task_loss(t.scored, t.meta)


def detector_loss(spark: SparkSession, folder: str) -> DataFrame:
    return Sc.detector_loss(Tables(spark, folder).scored)


def run_evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The evaluation report per run, upserted into the report table by run_id."""
    t = Tables(spark, folder)
    report = Sc.run_evaluation_report(t.scored, t.meta)
    report = write_table(report, run_dir(spark, "evaluated"))
    upsert_table(report, output_dir(spark, "evaluation_report"), ["run_id"])
    return report


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return Sc.model_comparison(t.scored, t.meta)


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    return Sc.scored_quality(Tables(spark, folder).scored)


def activation_quality(spark: SparkSession, folder: str) -> DataFrame:
    return A.activation_quality(Tables(spark, folder).activations)


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    return Cal.threshold_curve(Tables(spark, folder).scored)


def best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return Cal.best_threshold(Tables(spark, folder).scored)


def select_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated threshold per detector model, upserted into a copy of the model catalog."""
    t = Tables(spark, folder)
    chosen = Cal.select_threshold(t.scored, t.meta)
    catalog = Cal.upsert_thresholds(t.meta, chosen)
    write_table(catalog.coalesce(1), output_dir(spark, "model_meta"))
    return chosen


def pair_distance(spark: SparkSession, folder: str) -> DataFrame:
    """d per pair and tap; unpaired, null and width-mismatched activations are quarantined."""
    d, quarantine = A.pair_distance(Tables(spark, folder).activations)
    quarantine.write.mode("overwrite").parquet(output_dir(spark, "activation_quarantine"))
    return d


def repulsion_loss(spark: SparkSession, folder: str) -> DataFrame:
    return A.repulsion_loss(Tables(spark, folder).activations)


def attraction_loss(spark: SparkSession, folder: str) -> DataFrame:
    return A.attraction_loss(Tables(spark, folder).activations)


def total_loss(spark: SparkSession, folder: str) -> DataFrame:
    """task + det + act losses per scoring run, as its model was trained."""
    t = Tables(spark, folder)
    runs = run_models(t.scored)
    task = _task_loss(t.scored, t.meta).select("run_id", "task_loss")
    det = Sc.detector_loss(t.scored).select("run_id", "det_loss")
    act = A.activation_loss_by_model(t.activations, runs, t.meta)
    out = runs.join(task, "run_id", "left").join(det, "run_id", "left").join(act, "run_id", "left")
    total = F.col("task_loss") + F.coalesce(F.col("det_loss") * 1.0, F.lit(0.0)) \
        + F.coalesce(F.col("act_loss") * 1.0, F.lit(0.0))
    return out.select("run_id", "model_id", "task_loss", "det_loss", "act_loss", total.alias("total_loss"))


def layer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.layer_profile(Tables(spark, folder).activations)


def natural_distances(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.natural_distances(t.activations, run_models(t.scored), t.meta)


def suggest_margins(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return A.suggest_margins(A.natural_distances(t.activations, run_models(t.scored), t.meta))


def epoch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-epoch training summary; written as the training history table."""
    stats = H.epoch_stats(Tables(spark, folder).read("train_batches"))
    return write_table(stats, run_dir(spark, "training_history"))


def validation_score(spark: SparkSession, folder: str) -> DataFrame:
    return H.validation_score(Tables(spark, folder).read("val_epochs"))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    return H.early_stopping(Tables(spark, folder).read("val_epochs"))


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return H.best_candidate(Tables(spark, folder).read("val_epochs"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views by name) stating what the jobs above return.
# ---------------------------------------------------------------------------------------

_SCORED = """
WITH d AS (SELECT DISTINCT * FROM scored_rows),
s AS (
  SELECT d.*, list_position(logits, list_max(logits)) - 1 AS prediction,
         list_avg(list_transform(det_logits, lambda q: 1.0 / (1.0 + exp(-q)))) AS adv_score,
         coalesce(m.threshold, 0.5) AS threshold, m.family
  FROM d LEFT JOIN model_meta m USING (model_id)),
f AS (SELECT *, adv_score > threshold AS flagged FROM s)
"""

ADV_SCORE_SQL = """
SELECT run_id, row_id, is_adv,
  list_avg(list_transform(det_logits, lambda q: 1.0 / (1.0 + exp(-q)))) AS adv_score,
  list_max(list_transform(det_logits, lambda q: 1.0 / (1.0 + exp(-q)))) AS adv_score_max
FROM (SELECT DISTINCT * FROM scored_rows)
"""

FLAG_ROWS_SQL = _SCORED + "SELECT run_id, row_id, is_adv, model_id, adv_score, flagged FROM f"

PAIR_CLEAN_ADV_SQL = """
WITH d AS (SELECT DISTINCT * FROM scored_rows)
SELECT c.run_id, c.row_id, c.model_id, c.label, c.logits AS logits_clean, a.logits AS logits_adv,
       c.det_logits AS det_logits_clean, a.det_logits AS det_logits_adv
FROM d c JOIN d a ON c.run_id = a.run_id AND c.row_id = a.row_id AND c.is_adv = 0 AND a.is_adv = 1
"""

BINARY_METRICS_SQL = _SCORED + """
, c AS (SELECT run_id, is_adv, count(*) AS rows,
   count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
   count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
   count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn,
   count(*) FILTER (WHERE prediction <> 1 AND label <> 1) AS tn
  FROM f GROUP BY run_id, is_adv)
SELECT run_id, is_adv, rows, tp, fp, fn, tn,
  CASE WHEN rows = 0 THEN 0.0 ELSE (tp + tn) / rows END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c
"""

_DETECTOR_COUNTS = """
, c AS (SELECT run_id,
   count(*) FILTER (WHERE is_adv = 0) AS nc, count(*) FILTER (WHERE is_adv = 1) AS na,
   count(*) FILTER (WHERE is_adv = 0 AND flagged) AS fp, count(*) FILTER (WHERE is_adv = 1 AND flagged) AS tp,
   avg(adv_score) FILTER (WHERE is_adv = 0) AS mean_score_clean,
   avg(adv_score) FILTER (WHERE is_adv = 1) AS mean_score_adv
  FROM f WHERE det_logits IS NOT NULL GROUP BY run_id)
"""

DETECTOR_METRICS_SQL = _SCORED + _DETECTOR_COUNTS + """
SELECT run_id,
  CASE WHEN nc = 0 THEN 0.0 ELSE (nc - fp) / nc END AS tnr,
  CASE WHEN na = 0 THEN 0.0 ELSE tp / na END AS tpr,
  CASE WHEN nc + na = 0 THEN 0.0 ELSE (tp + nc - fp) / (nc + na) END AS det_accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS det_precision,
  CASE WHEN na = 0 THEN 0.0 ELSE tp / na END AS det_recall,
  mean_score_clean, mean_score_adv
FROM c
"""

SCORING_SUMMARY_SQL = _SCORED + """
SELECT run_id, count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN flagged THEN 1.0 WHEN flagged IS NULL THEN NULL ELSE 0.0 END) AS flagged_share,
  avg(adv_score) AS mean_score
FROM f WHERE is_adv = 0 GROUP BY run_id
"""

TASK_LOSS_SQL = _SCORED + """
, ce AS (SELECT run_id, is_adv, label, family,
   list_max(logits) + ln(list_sum(list_transform(logits, lambda z: exp(z - list_max(logits))))) - logits[label + 1] AS ce
  FROM f),
w AS (SELECT run_id, label, (SELECT count(*) FROM ce x WHERE x.run_id = ce.run_id AND x.is_adv = 0) / (2.0 * count(*)) AS w
  FROM ce WHERE is_adv = 0 GROUP BY run_id, label),
u AS (SELECT ce.*, w.w FROM ce LEFT JOIN w USING (run_id, label)
  WHERE is_adv = 0 OR family = 'alignment')
SELECT run_id, count(*) AS rows, avg(ce) AS task_loss_plain, sum(w * ce) / sum(w) AS task_loss
FROM u GROUP BY run_id
"""

DETECTOR_LOSS_SQL = """
WITH d AS (SELECT DISTINCT * FROM scored_rows WHERE det_logits IS NOT NULL),
h AS (SELECT run_id, is_adv, unnest(det_logits) AS q, generate_subscripts(det_logits, 1) AS k FROM d),
per AS (SELECT run_id, k, avg(greatest(q, 0) - q * is_adv + ln(1 + exp(-abs(q)))) AS loss, count(*) AS rows
  FROM h GROUP BY run_id, k)
SELECT run_id, max(rows) AS rows, sum(loss) AS det_loss FROM per GROUP BY run_id
"""

RUN_EVALUATION_REPORT_SQL = _SCORED + """
, t AS (SELECT run_id, first(model_id) AS model_id, first(family) AS family, first(threshold) AS threshold,
   count(*) FILTER (WHERE is_adv = 0 AND prediction = 1 AND label = 1) AS ctp,
   count(*) FILTER (WHERE is_adv = 0 AND prediction = 1 AND label <> 1) AS cfp,
   count(*) FILTER (WHERE is_adv = 0 AND prediction <> 1 AND label = 1) AS cfn,
   count(*) FILTER (WHERE is_adv = 0) AS cn,
   count(*) FILTER (WHERE is_adv = 1 AND prediction = 1 AND label = 1) AS atp,
   count(*) FILTER (WHERE is_adv = 1 AND prediction = 1 AND label <> 1) AS afp,
   count(*) FILTER (WHERE is_adv = 1 AND prediction <> 1 AND label = 1) AS afn,
   count(*) FILTER (WHERE is_adv = 1) AS an,
   count(*) FILTER (WHERE is_adv = 0 AND prediction = label) AS cok,
   count(*) FILTER (WHERE is_adv = 1 AND prediction = label) AS aok
  FROM f GROUP BY run_id)
""" + _DETECTOR_COUNTS.replace(", c AS", ", c AS") + """
SELECT t.run_id, model_id, family, threshold,
  CASE WHEN t.cn = 0 THEN 0.0 ELSE cok / t.cn END AS clean_accuracy,
  CASE WHEN ctp + cfp = 0 THEN 0.0 ELSE ctp / (ctp + cfp) END AS clean_precision,
  CASE WHEN ctp + cfn = 0 THEN 0.0 ELSE ctp / (ctp + cfn) END AS clean_recall,
  CASE WHEN t.an = 0 THEN 0.0 ELSE aok / t.an END AS adv_accuracy,
  CASE WHEN atp + afp = 0 THEN 0.0 ELSE atp / (atp + afp) END AS adv_precision,
  CASE WHEN atp + afn = 0 THEN 0.0 ELSE atp / (atp + afn) END AS adv_recall,
  CASE WHEN c.nc = 0 THEN 0.0 ELSE (c.nc - c.fp) / c.nc END AS tnr,
  CASE WHEN c.na = 0 THEN 0.0 ELSE c.tp / c.na END AS tpr,
  CASE WHEN c.nc + c.na = 0 THEN 0.0 ELSE (c.tp + c.nc - c.fp) / (c.nc + c.na) END AS det_accuracy,
  CASE WHEN c.tp + c.fp = 0 THEN 0.0 ELSE c.tp / (c.tp + c.fp) END AS det_precision,
  CASE WHEN c.na = 0 THEN 0.0 ELSE c.tp / c.na END AS det_recall,
  c.mean_score_clean, c.mean_score_adv
FROM t LEFT JOIN c USING (run_id)
"""

MODEL_COMPARISON_SQL = _SCORED + """
SELECT model_id, count(DISTINCT run_id) AS runs, count(*) FILTER (WHERE is_adv = 0) AS clean_rows,
  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_adv = 0) AS clean_accuracy,
  avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_adv = 1) AS adv_accuracy,
  CASE WHEN count(*) FILTER (WHERE det_logits IS NOT NULL) = 0 THEN NULL ELSE
    coalesce(count(*) FILTER (WHERE is_adv = 1 AND flagged) / nullif(count(*) FILTER (WHERE is_adv = 1 AND det_logits IS NOT NULL), 0), 0.0) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE det_logits IS NOT NULL) = 0 THEN NULL ELSE
    coalesce(count(*) FILTER (WHERE is_adv = 0 AND NOT flagged) / nullif(count(*) FILTER (WHERE is_adv = 0 AND det_logits IS NOT NULL), 0), 0.0) END AS tnr
FROM f GROUP BY model_id
"""

SCORED_QUALITY_SQL = """
WITH r AS (SELECT run_id, row_id, count(*) AS rows,
   max(CASE WHEN is_adv = 0 THEN 1 ELSE 0 END) AS c, max(CASE WHEN is_adv = 1 THEN 1 ELSE 0 END) AS a
  FROM scored_rows GROUP BY run_id, row_id)
SELECT run_id, sum(rows) AS rows, sum(c + a) AS distinct_rows,
  count(*) FILTER (WHERE c = 1 AND a = 0) AS clean_orphans, count(*) FILTER (WHERE a = 1 AND c = 0) AS adv_orphans
FROM r GROUP BY run_id
"""

ACTIVATION_QUALITY_SQL = """
WITH r AS (SELECT run_id, layer, row_id, count(*) AS rows,
   max(CASE WHEN is_adv = 0 THEN 1 ELSE 0 END) AS c, max(CASE WHEN is_adv = 1 THEN 1 ELSE 0 END) AS a,
   max(CASE WHEN is_adv = 0 AND activation IS NULL THEN 1 ELSE 0 END) AS cn,
   max(CASE WHEN is_adv = 1 AND activation IS NULL THEN 1 ELSE 0 END) AS an
  FROM activations GROUP BY run_id, layer, row_id)
SELECT run_id, layer, sum(rows) AS rows, sum(c + a) AS distinct_rows, sum(cn + an) AS null_rows,
  count(*) FILTER (WHERE c = 1 AND a = 1 AND cn = 0 AND an = 0) AS pairs,
  count(*) FILTER (WHERE c + a = 1) AS orphans
FROM r GROUP BY run_id, layer
"""

_PAIRS = """
WITH d AS (SELECT DISTINCT * FROM activations WHERE activation IS NOT NULL),
p AS (SELECT c.run_id, c.row_id, c.layer, c.activation AS hc, a.activation AS ha
  FROM d c JOIN d a ON c.run_id = a.run_id AND c.row_id = a.row_id AND c.layer = a.layer
   AND c.is_adv = 0 AND a.is_adv = 1 WHERE len(c.activation) = len(a.activation)),
q AS (SELECT *, list_avg(list_transform(list_zip(hc, ha), lambda x: (x[2] - x[1]) * (x[2] - x[1]))) AS d FROM p)
"""

PAIR_DISTANCE_SQL = _PAIRS + "SELECT run_id, row_id, layer, d FROM q"

REPULSION_LOSS_SQL = _PAIRS + """
, m AS (SELECT * FROM (VALUES (0, 0.0021), (1, 0.0043)) v(layer, margin)),
l AS (SELECT run_id, layer, count(*) AS pairs, avg(greatest(margin - d, 0)) AS loss FROM q JOIN m USING (layer)
  GROUP BY run_id, layer)
SELECT run_id, sum(pairs) AS pairs, sum(loss) AS repulsion_loss FROM l GROUP BY run_id
"""

ATTRACTION_LOSS_SQL = _PAIRS + """
, l AS (SELECT run_id, layer, count(*) AS pairs, avg(d) AS loss FROM q GROUP BY run_id, layer)
SELECT run_id, sum(pairs) AS pairs, sum(loss) AS attraction_loss FROM l GROUP BY run_id
"""

LAYER_PROFILE_SQL = _PAIRS + """
, l AS (SELECT run_id, layer, count(*) AS pairs, avg(d) AS mean_d,
   sqrt(sum(list_sum(list_transform(hc, lambda v: v * v))) / sum(len(hc))) AS scale FROM q GROUP BY run_id, layer)
SELECT run_id, layer, pairs, mean_d, scale, mean_d / (scale * scale + 1e-12) AS ratio FROM l
"""

_NATURAL = LAYER_PROFILE_SQL.replace("SELECT run_id, layer, pairs, mean_d, scale, mean_d / (scale * scale + 1e-12) AS ratio FROM l", """
, runs AS (SELECT run_id, first(model_id) AS model_id FROM scored_rows GROUP BY run_id),
nat AS (SELECT l.run_id, l.layer, greatest(l.mean_d, 1e-8) AS d_natural FROM l JOIN runs USING (run_id)
  JOIN model_meta m USING (model_id) WHERE m.family = 'detector' AND m.use_act_loss)
""")

NATURAL_DISTANCES_SQL = _NATURAL + "SELECT run_id, layer, d_natural FROM nat"

SUGGEST_MARGINS_SQL = _NATURAL + """
SELECT run_id, list(2.0 * d_natural ORDER BY layer) AS margins FROM nat GROUP BY run_id
"""

_CURVE = """
WITH d AS (SELECT DISTINCT * FROM scored_rows WHERE det_logits IS NOT NULL),
s AS (SELECT run_id, model_id, is_adv, list_avg(list_transform(det_logits, lambda q: 1.0 / (1.0 + exp(-q)))) AS score FROM d),
g AS (SELECT range AS k, (range + 1) / 100.0 AS t FROM range(99)),
c AS (SELECT {group}, k, t,
   count(*) FILTER (WHERE is_adv = 1 AND score > t) AS tp, count(*) FILTER (WHERE is_adv = 1) AS na,
   count(*) FILTER (WHERE is_adv = 0 AND score <= t) AS tn, count(*) FILTER (WHERE is_adv = 0) AS nc
  FROM s, g GROUP BY {group}, k, t),
r AS (SELECT *, coalesce(tp / nullif(na, 0), 0.0) AS tpr, coalesce(tn / nullif(nc, 0), 0.0) AS tnr FROM c)
"""

THRESHOLD_CURVE_SQL = _CURVE.format(group="run_id") + """
SELECT run_id, k::INTEGER AS k, t AS threshold, tpr, tnr, (tpr + tnr) / 2 AS balanced FROM r
"""

BEST_THRESHOLD_SQL = _CURVE.format(group="run_id") + """
SELECT run_id, arg_max(t, (tp * nc + tn * na) * 1000 - k) AS threshold,
  arg_max((tpr + tnr) / 2, (tp * nc + tn * na) * 1000 - k) AS balanced
FROM r GROUP BY run_id
"""

SELECT_THRESHOLD_SQL = _CURVE.format(group="model_id") + """
SELECT model_id, arg_max(t, (tp * nc + tn * na) * 1000 - k) AS threshold,
  arg_max((tpr + tnr) / 2, (tp * nc + tn * na) * 1000 - k) AS balanced
FROM r GROUP BY model_id
"""

EPOCH_STATS_SQL = """
WITH b AS (SELECT DISTINCT * FROM train_batches)
SELECT run_id, epoch, count(*) AS batches, sum(n_clean) AS rows,
  sum(task_loss * n_clean) / sum(n_clean) AS task_loss, sum(det_loss * n_clean) / sum(n_clean) AS det_loss,
  sum(act_loss * n_clean) / sum(n_clean) AS act_loss,
  sum(task_clean_correct) / sum(n_clean) AS task_clean_acc, sum(task_adv_correct) / sum(n_clean) AS task_adv_acc,
  sum(det_clean_correct) / sum(n_clean) AS det_clean_acc, sum(det_adv_correct) / sum(n_clean) AS det_adv_acc
FROM b GROUP BY run_id, epoch
"""

VALIDATION_SCORE_SQL = """
SELECT run_id, epoch, (round(task_clean_acc * 10000) + round(second_acc * 10000)) / 20000.0 AS score
FROM (SELECT DISTINCT * FROM val_epochs)
"""

BEST_CANDIDATE_SQL = """
WITH e AS (SELECT DISTINCT * FROM val_epochs WHERE search_id IS NOT NULL),
last AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) = 1),
c AS (SELECT search_id, cand_pos, run_id, factor,
   (round(task_clean_acc * 10000) + round(second_acc * 10000)) / 20000.0 AS score,
   count(*) OVER (PARTITION BY search_id) AS candidates FROM last)
SELECT search_id, cand_pos, run_id, factor, score, candidates FROM c
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY score DESC, cand_pos) = 1
"""

# Early stopping replayed epoch by epoch with a recursive query; scores are kept in units of
# 1/20000 (both parts have four decimals), so min_delta 0.0001 is 2 units and ties are exact.
EARLY_STOPPING_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT run_id, epoch, round(task_clean_acc * 10000) AS a4, round(second_acc * 10000) AS b4
  FROM val_epochs WHERE search_id IS NULL),
st(run_id, epoch, best, kept, p, stopped) AS (
  SELECT DISTINCT run_id, -1, -20000.0, NULL::INTEGER, 5, false FROM e
  UNION ALL
  SELECT run_id, epoch,
    CASE WHEN imp THEN s2 ELSE best END,
    CASE WHEN imp THEN epoch ELSE kept END,
    CASE WHEN imp THEN 5 WHEN p - 1 = 0 AND NOT gate THEN 1 ELSE p - 1 END,
    NOT imp AND p - 1 = 0 AND gate
  FROM (SELECT st.run_id, e.epoch, st.best, st.kept, st.p, e.a4 + e.b4 AS s2,
          e.a4 + e.b4 > st.best + 2 AS imp, e.a4 > 9000 AND e.b4 > 9000 AS gate
        FROM st JOIN e ON e.run_id = st.run_id AND e.epoch = st.epoch + 1
        WHERE NOT st.stopped))
SELECT run_id, kept::INTEGER AS kept_epoch, best / 20000.0 AS best_score, epoch::INTEGER AS stop_epoch, stopped
FROM st WHERE epoch >= 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) = 1
"""

# Total loss per run: the task loss, the detector loss and the model's activation loss
# (repulsion with the model's own margins per tap, or attraction), absent terms skipped.
TOTAL_LOSS_SQL = """
WITH task AS (""" + TASK_LOSS_SQL.strip() + """),
det AS (""" + DETECTOR_LOSS_SQL.strip() + """),
acts AS (SELECT DISTINCT * FROM activations WHERE activation IS NOT NULL),
pq AS (SELECT c.run_id, c.layer,
    list_avg(list_transform(list_zip(c.activation, a.activation), lambda x: (x[2] - x[1]) * (x[2] - x[1]))) AS d
  FROM acts c JOIN acts a ON c.run_id = a.run_id AND c.row_id = a.row_id AND c.layer = a.layer
   AND c.is_adv = 0 AND a.is_adv = 1 WHERE len(c.activation) = len(a.activation)),
runs AS (SELECT run_id, first(model_id) AS model_id FROM (SELECT DISTINCT run_id, model_id FROM scored_rows)
  GROUP BY run_id),
rm AS (SELECT r.run_id, m.family, m.use_act_loss, m.act_margin FROM runs r JOIN model_meta m USING (model_id)),
tap AS (SELECT pq.run_id, pq.layer,
   avg(CASE WHEN rm.family = 'detector' THEN greatest(rm.act_margin[pq.layer + 1] - pq.d, 0) ELSE pq.d END) AS loss
  FROM pq JOIN rm USING (run_id)
  WHERE rm.use_act_loss AND (rm.family = 'alignment' OR rm.act_margin IS NOT NULL)
  GROUP BY pq.run_id, pq.layer),
act AS (SELECT run_id, sum(loss) AS act_loss FROM tap GROUP BY run_id)
SELECT r.run_id, r.model_id, t.task_loss, d.det_loss, a.act_loss,
  t.task_loss + coalesce(d.det_loss, 0) + coalesce(a.act_loss, 0) AS total_loss
FROM runs r LEFT JOIN task t USING (run_id) LEFT JOIN det d USING (run_id) LEFT JOIN act a USING (run_id)
"""


def ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well each run's scores rank intrusions and perturbed copies, independently of thresholds."""
    return D.ranking_quality(Tables(spark, folder).scored)


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each detector model's scores have moved from its first week, day by day."""
    t = Tables(spark, folder)
    return D.score_drift(t.scored, t.meta)


def blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of traffic in which each model misses intrusions or raises false alarms."""
    t = Tables(spark, folder)
    return find_blind_spots(t.scored, t.read("scored_flows"), t.flows, t.meta)


def head_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Whether both detector heads pull their weight: agreement and per-head rates per run."""
    t = Tables(spark, folder)
    return Sc.head_agreement(t.scored, t.meta)


HEAD_AGREEMENT_SQL = _SCORED + """
, h AS (SELECT run_id, is_adv, 1.0 / (1.0 + exp(-det_logits[1])) > threshold AS f1,
   1.0 / (1.0 + exp(-det_logits[2])) > threshold AS f2 FROM f WHERE det_logits IS NOT NULL)
SELECT run_id, count(*) AS rows, avg(CASE WHEN f1 = f2 THEN 1.0 ELSE 0.0 END) AS agreement,
  avg(CASE WHEN f1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_adv = 1) AS head1_tpr,
  avg(CASE WHEN f2 THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_adv = 1) AS head2_tpr,
  avg(CASE WHEN f1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_adv = 0) AS head1_fpr,
  avg(CASE WHEN f2 THEN 1.0 ELSE 0.0 END) FILTER (WHERE is_adv = 0) AS head2_fpr
FROM h GROUP BY run_id
"""

_DISTINCT_SCORES = """
WITH d AS (SELECT DISTINCT ON (run_id, row_id, is_adv) run_id, model_id, is_adv, label, logits[2] - logits[1] AS margin, scored_at,
  CASE WHEN det_logits IS NOT NULL THEN list_avg(list_transform(det_logits, lambda q: 1.0 / (1.0 + exp(-q)))) END AS score
  FROM scored_rows)"""

# The area under the curve from the mean rank of the positive rows.
RANKING_QUALITY_SQL = _DISTINCT_SCORES + """,
m AS (SELECT run_id, CASE is_adv WHEN 0 THEN 'clean' ELSE 'adv' END AS measure, margin AS s, label = 1 AS up FROM d
  UNION ALL SELECT run_id, 'detector', score, is_adv = 1 FROM d WHERE score IS NOT NULL),
r AS (SELECT run_id, measure, up, rank() OVER w + (count(*) OVER (PARTITION BY run_id, measure, s) - 1) / 2.0 AS mid
  FROM m WINDOW w AS (PARTITION BY run_id, measure ORDER BY s)),
c AS (SELECT run_id, measure, count(*) FILTER (up) AS p, count(*) FILTER (NOT up) AS n, sum(mid) FILTER (up) AS ranks FROM r GROUP BY ALL),
a AS (SELECT run_id, measure, CASE WHEN p > 0 AND n > 0 THEN (ranks - p * (p + 1) / 2.0) / (p::DOUBLE * n) END AS auc FROM c)
SELECT run_id, max(auc) FILTER (measure = 'clean') AS task_auc_clean, max(auc) FILTER (measure = 'adv') AS task_auc_adv,
  max(auc) FILTER (measure = 'detector') AS detector_auc FROM a GROUP BY run_id
"""

# Both shares at every score that occurs on the day or in the first week.
SCORE_DRIFT_SQL = _DISTINCT_SCORES + """,
s AS (SELECT model_id, scored_at::DATE AS day, score FROM d WHERE is_adv = 0 AND score IS NOT NULL),
ref AS (SELECT model_id, score FROM s JOIN (SELECT model_id, min(day) AS first FROM s GROUP BY model_id) USING (model_id) WHERE day < first + 7),
days AS (SELECT DISTINCT model_id, day FROM s),
u AS (SELECT model_id, day, score, 1 AS own, 0 AS early FROM s
  UNION ALL SELECT model_id, day, score, 0, 1 FROM ref JOIN days USING (model_id)),
t AS (SELECT model_id, day, sum(own) OVER up AS own, sum(early) OVER up AS early, sum(own) OVER everything AS owns, sum(early) OVER everything AS earlies FROM u
  WINDOW up AS (PARTITION BY model_id, day ORDER BY score), everything AS (PARTITION BY model_id, day)),
g AS (SELECT model_id, day, max(abs(own / owns - early / earlies)) AS shift FROM t GROUP BY ALL)
SELECT s.model_id, s.day, count(*) AS rows, avg((score > coalesce(threshold, 0.5))::INTEGER) AS flagged_share, any_value(g.shift) AS shift
FROM s JOIN g USING (model_id, day) JOIN model_meta m ON m.model_id = s.model_id GROUP BY s.model_id, s.day
"""

BLIND_SPOTS_SQL = _DISTINCT_SCORES.replace("run_id, model_id,", "run_id, row_id, model_id, logits,") + """,
f AS (SELECT DISTINCT src, id, coalesce(proto, 'nan') AS proto, coalesce(service, 'nan') AS service, coalesce(state, 'nan') AS state FROM flow_records),
r AS (SELECT d.model_id, proto, service, state, is_adv, label, logits[2] > logits[1] AS alarm, coalesce(score > coalesce(threshold, 0.5), false) AS flagged
  FROM d JOIN (SELECT DISTINCT * FROM scored_flows) USING (run_id, row_id) JOIN f USING (src, id) LEFT JOIN model_meta m ON m.model_id = d.model_id)
SELECT model_id, proto, service, state, count(*) FILTER (is_adv = 0 AND label = 1) AS intrusions, count(*) FILTER (is_adv = 0 AND label = 0) AS benign,
  avg((NOT alarm)::INTEGER) FILTER (is_adv = 0 AND label = 1) AS missed_share, avg(alarm::INTEGER) FILTER (is_adv = 0 AND label = 0) AS false_alarm_share,
  avg((NOT alarm AND NOT flagged)::INTEGER) FILTER (is_adv = 1 AND label = 1) AS evaded_share
FROM r GROUP BY model_id, CUBE (proto, service, state)
"""
