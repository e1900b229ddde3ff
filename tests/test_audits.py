"""Exact distribution comparisons, leaks between splits and attack audits against brute force."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.functions import network as N
from flowguard.operators import distributions as D
from flowguard.operators import prepare as P
from flowguard.operators.models import perturb_rows
from flowguard.operators.leakage import leaking_flows, write_clean_test
from flowguard.plans import model_jobs
from flowguard.plans.common import Tables


def test_area_counts_equal_scores_half(spark):
    rows = [(1, s, True) for s in (0.4, 0.8)] + [(1, s, False) for s in (0.4, 0.5)] + [(2, 0.1, True), (2, None, False)]
    rows += [(3, float(i % 50), i % 3 == 0) for i in range(3000)]
    found = D.area_under_curve(spark.createDataFrame(rows, "g int, s double, up boolean").repartition(7), ["g"], "s", F.col("up"))
    ups, downs = ([s for g, s, up in rows if g == 3 and up == side] for side in (True, False))
    pairs = sum((a > b) + (a == b) / 2 for a in ups for b in downs) / (len(ups) * len(downs))
    areas = dict(map(tuple, found.collect()))
    assert areas[1] == 0.625 and areas[2] is None and math.isclose(areas[3], pairs)


def test_drift_is_the_largest_gap(spark):
    logit = lambda p: math.log(p / (1 - p))
    start = dt.datetime(2026, 3, 2, 23)
    rows = [(1, i, 0, 1, [logit(s)], start + dt.timedelta(days=day)) for i, (day, s) in enumerate([(0, .2), (1, .2), (6, .4), (6, .6), (9, .2), (9, .4)])]
    rows += [rows[0], (1, 50, 1, 1, [9.0], start), (2, 1, 0, 2, None, start)]
    scored = spark.createDataFrame(rows, "run_id long, row_id long, is_adv int, model_id long, det_logits array<double>, scored_at timestamp_ntz")
    meta = spark.createDataFrame([(1, "detector", 0.3, True, None)], "model_id long, family string, threshold double, use_act_loss boolean, act_margin array<double>")
    found = {r.day.day: r for r in D.score_drift(scored, meta).collect()}
    assert set(found) == {2, 3, 8, 11} and math.isclose(found[11].shift, 0.25) and found[11].flagged_share == 0.5 and found[2].rows == 1


def test_leaks_match_whole_rows(spark, tmp_path):
    rows = [("train", 1, "a", None, 1.0, 0), ("train", 2, "a", None, 1.0, 1), ("train", 3, None, "a", 1.0, 1), ("train", 4, "b", "c", 2.0, 1),
            ("test", 1, "a", None, 1.0, 1), ("test", 2, None, "a", 1.0, 1), ("test", 3, "B", "c", 2.0, 1), ("test", 4, None, None, 1.0, 0), ("test", 5, "b", "c", 2.0, 0)]
    flows = spark.createDataFrame(rows, "src string, id long, x string, y string, z double, label int")
    test = flows.where("src = 'test'")
    leaks = leaking_flows(flows.where("src = 'train'"), test, ["x", "y", "z"])
    assert sorted(map(tuple, leaks.collect())) == [(1, 1, 2, 1), (2, 1, 1, 0), (5, 0, 1, 1)]
    assert sorted(r.id for r in write_clean_test(test, leaks, str(tmp_path / "clean")).collect()) == [3, 4]


@pytest.fixture(scope="module")
def attacked(spark, data_dir):
    """Models, clean rows, labels and the one-step copies against each model, as whole tables."""
    t = Tables(spark, f"{data_dir}/sf0.001")
    rows = t.split("test").collect()
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    at = {mid: [S.FEATURES.index(f) for f in m.features] for mid, m in t.models.items()}
    copies = {}
    for mid, m in t.models.items():
        copies[mid] = x.copy()
        copies[mid][:, at[mid]] = N.fgsm(m.network, x[:, at[mid]], y, m.eps, m.mask)
    return t, x, y, at, copies


def test_transfer_matches_every_pair(spark, attacked):
    t, x, y, at, copies = attacked
    found = {(r.source_model_id, r.target_model_id): r for r in model_jobs.attack_transfer(spark, t.folder).collect()}
    assert set(found) == {(a, b) for a in t.models for b in t.models}
    for (source, target), r in found.items():
        net = t.models[target].network
        clean, seen = net.forward(x[:, at[target]]).logits.argmax(1) == y, net.forward(copies[source][:, at[target]])
        still = seen.logits.argmax(1) == y
        assert r.rows == len(y) and math.isclose(r.clean_accuracy, clean.mean()) and math.isclose(r.adv_accuracy, still.mean())
        assert math.isclose(r.fooled_share, (~still[clean]).mean())
        assert r.detection_rate is None if not net.has_detectors else math.isclose(r.detection_rate, (N.sigmoid(seen.det_logits).mean(1) > t.models[target].threshold).mean())


def test_feasibility_in_original_units(spark, attacked):
    t, x, _, at, copies = attacked
    stats = {r.feature: r for r in t.fitted.statistics.to_frame(spark).collect()}
    encoded = t.flows.where("src = 'train'").select(*t.fitted.vocabulary.lookups(S.CATEGORICAL), "*")
    raw = encoded.select(*[c.cast("double").alias(f) for f, c in P.feature_inputs().items()]).toPandas()
    found = {(r.model_id, r.feature): r for r in model_jobs.attack_feasibility(spark, t.folder).collect()}
    assert set(found) == {(mid, f) for mid, m in t.models.items() for f, k in zip(m.features, m.mask) if k == 1}
    for (mid, feature), r in found.items():
        i, s = S.FEATURES.index(feature), stats[feature]
        low, high = ((v - s.mean) / s.scale for v in (raw[feature].min(), raw[feature].max()))
        clean, copy = x[:, i], copies[mid][:, i]
        inside = (clean >= low) & (clean <= high)
        assert math.isclose(r.below_share, (inside & (copy < low)).mean()) and math.isclose(r.above_share, (inside & (copy > high)).mean())
        assert math.isclose(r.raw_step, t.models[mid].eps * s.scale)
    assert any(r.below_share > 0 for r in found.values())


def test_worst_case_counts_any_working_attack(spark, attacked):
    t, x, y, at, _ = attacked
    rows = t.split("test").where("label = 1").select("features", F.xxhash64("src", "id").alias("k")).collect()
    x, keys, y = np.array([r.features for r in rows]), np.array([r.k for r in rows]), np.ones(len(rows), int)
    for r in model_jobs.worst_case_evasion(spark, t.folder).collect():
        m = t.models[r.model_id]

        def caught(rows):
            seen = m.network.forward(rows)
            return (seen.logits.argmax(1) == 1) | (N.sigmoid(seen.det_logits).mean(1) > m.threshold if m.network.has_detectors else False)

        clean = caught(x[:, at[r.model_id]])
        names = ["fgsm", "pgd", *["pgd_adaptive"] * m.network.has_detectors]
        evaded = np.array([clean & ~caught(perturb_rows(m, x[:, at[r.model_id]], y, keys, name)) for name in names])
        shares = [*evaded.sum(1), evaded.any(0).sum()]
        shares = [s / clean.sum() for s in shares] if clean.any() else [None] * len(shares)
        expected = [*shares[:-1], *[None] * (3 - len(names)), shares[-1]]
        found = [r.fgsm_evaded, r.pgd_evaded, r.adaptive_evaded, r.worst_evaded]
        assert (r.rows, r.caught) == (len(y), clean.sum()) and all(a is b is None or math.isclose(a, b) for a, b in zip(found, expected))


def test_reasons_are_the_largest_falls_of_the_margin(spark, attacked):
    t, x, _, at, _ = attacked
    order = {(r.src, r.id): i for i, r in enumerate(t.split("test").collect())}
    for r in model_jobs.explain_predictions(spark, t.folder).where("id % 9 = 0").collect():
        m, row = t.models[r.model_id], x[order[r.src, r.id]][at[r.model_id]]
        logits = m.network.forward(row[None]).logits[0]
        margin = lambda z: z[r.prediction] - z[1 - r.prediction]
        falls = {f: round(margin(logits) - margin(m.network.forward(np.where(np.arange(len(row)) == i, 0, row)[None]).logits[0]), 6) for i, f in enumerate(m.features)}
        best = sorted((f for f in falls if falls[f] > 0), key=lambda f: -falls[f])[:3]
        assert r.prediction == logits.argmax() and math.isclose(r.margin, margin(logits), abs_tol=1e-9)
        assert np.allclose(r.contributions, [falls[f] for f in best], atol=2e-6) and len(r.reasons) == len(best)
