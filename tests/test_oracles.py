"""Jobs against DuckDB SQL that states what each returns, on the sf0.01 tables."""

import pytest

from flowguard.plans import flow_jobs as FJ
from flowguard.plans import model_jobs as MJ
from flowguard.plans import scoring_jobs as SJ
from flowguard.plans import stream_jobs as ST
from tests.compare import assert_same, duck

# (job, SQL, number of leading key columns used to match rows)
CASES = [
    (FJ.csv_scan, FJ.CSV_SCAN_SQL, None),
    (FJ.flow_redeliveries, FJ.FLOW_REDELIVERIES_SQL, 1),
    (FJ.null_profile, FJ.NULL_PROFILE_SQL, 2),
    (FJ.split_distribution, FJ.SPLIT_DISTRIBUTION_SQL, 1),
    (FJ.fill_missing, FJ.FILL_MISSING_SQL, 2),
    (FJ.ordinal_fit, FJ.ORDINAL_FIT_SQL, 2),
    (FJ.ordinal_apply, FJ.ORDINAL_APPLY_SQL, 2),
    (FJ.scaler_fit, FJ.SCALER_FIT_SQL, 1),
    (FJ.unseen_categories, FJ.UNSEEN_CATEGORIES_SQL, 2),
    (FJ.stratum_variants, FJ.STRATUM_VARIANTS_SQL, 2),
    (MJ.config_rebuild, MJ.CONFIG_REBUILD_SQL, 1),
    (MJ.model_catalog_check, MJ.CATALOG_CHECK_SQL, 1),
    (MJ.predict, MJ.PREDICT_SQL, 3),
    (MJ.layer_activations, MJ.LAYER_ACTIVATIONS_SQL, 4),
    (MJ.detector_logits, MJ.DETECTOR_LOGITS_SQL, 3),
    (MJ.score_from_saved, MJ.SCORE_FROM_SAVED_SQL, 3),
    (MJ.feature_drift, MJ.FEATURE_DRIFT_SQL, 1),
    (FJ.scaler_apply, MJ.SCALER_APPLY_SQL, 2),
    (MJ.align_features, MJ.ALIGN_FEATURES_SQL, 3),
    (SJ.adv_score, SJ.ADV_SCORE_SQL, 3),
    (SJ.flag_rows, SJ.FLAG_ROWS_SQL, 3),
    (SJ.pair_clean_adv, SJ.PAIR_CLEAN_ADV_SQL, 2),
    (SJ.binary_metrics, SJ.BINARY_METRICS_SQL, 2),
    (SJ.detector_metrics, SJ.DETECTOR_METRICS_SQL, 1),
    (SJ.scoring_summary, SJ.SCORING_SUMMARY_SQL, 1),
    (SJ.task_loss, SJ.TASK_LOSS_SQL, 1),
    (SJ.detector_loss, SJ.DETECTOR_LOSS_SQL, 1),
    (SJ.run_evaluation_report, SJ.RUN_EVALUATION_REPORT_SQL, 1),
    (SJ.model_comparison, SJ.MODEL_COMPARISON_SQL, 1),
    (SJ.scored_quality, SJ.SCORED_QUALITY_SQL, 1),
    (SJ.activation_quality, SJ.ACTIVATION_QUALITY_SQL, 2),
    (SJ.ranking_quality, SJ.RANKING_QUALITY_SQL, 1),
    (SJ.score_drift, SJ.SCORE_DRIFT_SQL, 2),
    (SJ.blind_spots, SJ.BLIND_SPOTS_SQL, 4),
    (SJ.pair_distance, SJ.PAIR_DISTANCE_SQL, 3),
    (SJ.repulsion_loss, SJ.REPULSION_LOSS_SQL, 1),
    (SJ.attraction_loss, SJ.ATTRACTION_LOSS_SQL, 1),
    (SJ.layer_profile, SJ.LAYER_PROFILE_SQL, 2),
    (SJ.natural_distances, SJ.NATURAL_DISTANCES_SQL, 2),
    (SJ.suggest_margins, SJ.SUGGEST_MARGINS_SQL, 1),
    (SJ.threshold_curve, SJ.THRESHOLD_CURVE_SQL, 2),
    (SJ.best_threshold, SJ.BEST_THRESHOLD_SQL, 1),
    (SJ.select_threshold, SJ.SELECT_THRESHOLD_SQL, 1),
    (SJ.epoch_stats, SJ.EPOCH_STATS_SQL, 2),
    (SJ.validation_score, SJ.VALIDATION_SCORE_SQL, 2),
    (SJ.best_candidate, SJ.BEST_CANDIDATE_SQL, 1),
    (SJ.early_stopping, SJ.EARLY_STOPPING_SQL, 1),
    (SJ.head_agreement, SJ.HEAD_AGREEMENT_SQL, 1),
    (SJ.total_loss, SJ.TOTAL_LOSS_SQL, 1),
    (ST.alert_stream, ST.ALERT_STREAM_SQL, 3),
    (ST.run_metrics_stream, ST.RUN_METRICS_STREAM_SQL, 1),
    (ST.hourly_scoring_volume, ST.HOURLY_SCORING_VOLUME_SQL, 1),
]


@pytest.mark.parametrize("job,sql,nkeys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_job_matches_sql(spark, data_dir, job, sql, nkeys, scale):
    folder = f"{data_dir}/{scale}"
    df = job(spark, folder)
    rows, cols = duck(folder, sql)
    keys = list(range(nkeys)) if nkeys else None
    assert_same([tuple(r) for r in df.collect()], df.columns, rows, cols, tol=1e-9, keys=keys)
