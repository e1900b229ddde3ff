"""The Spark ML estimator: networks of any shape, saved with their preparation and usable in pipelines."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.estimator import FlowClassifier
from flowguard.functions import network as N
from flowguard.plans import training_jobs
from flowguard.plans.common import Tables

SMALL = {"widths": [12, 8], "heads": [1], "detectorHidden": 4, "epochs": 2, "attack": "fgsm", "batchSize": 64, "learningRate": 0.01}


@pytest.fixture(scope="module")
def flows(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.001").flows


def test_saved_pipeline_scores_new_flows_alike(flows, tmp_path):
    stages = [SQLTransformer(statement="SELECT *, 1 AS scores FROM __THIS__"), FlowClassifier(**SMALL)]
    fitted = Pipeline(stages=stages).fit(flows)
    assert fitted.stages[1].history.where("kept").count() == 1
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    test = flows.where("src = 'test'")
    before, after = (m.transform(test).orderBy("id").toPandas() for m in (fitted, loaded))
    assert after.columns.tolist() == [*flows.columns, "scores", "prediction", "head_scores", "adv_score", "flagged"]
    assert len(after) == test.count() and (before.prediction == after.prediction).all()
    np.testing.assert_allclose(before.adv_score, after.adv_score, rtol=1e-12)
    assert (after.flagged == (after.adv_score > 0.5)).all() and {len(h) for h in after.head_scores} == {1}

    few = loaded.transform(test.limit(3)).toPandas().set_index("id")  # other flows do not matter
    np.testing.assert_allclose(few.adv_score, after.set_index("id").adv_score[few.index], rtol=1e-9)
    odd = loaded.transform(test.limit(2).withColumn("dur", F.lit(None).cast("double"))).collect()
    assert all(r[c] is None for r in odd for c in ("prediction", "head_scores", "adv_score", "flagged"))
    unseen = loaded.transform(test.limit(2).withColumn("proto", F.lit("unheard of"))).collect()
    assert all(r["prediction"] in (0, 1) for r in unseen)
    with pytest.raises(ValueError, match="prediction"):
        fitted.stages[1].transform(after_frame(test))


def after_frame(test):
    return test.withColumn("prediction", F.lit(1))


def test_estimator_keeps_its_parameters(spark, tmp_path):
    FlowClassifier(**SMALL).save(str(tmp_path / "estimator"))
    loaded = FlowClassifier.load(str(tmp_path / "estimator"))
    assert {name: loaded.getOrDefault(name) for name in SMALL} == SMALL


def test_shape_follows_the_parameters():
    layout, taps, hidden = FlowClassifier(widths=[5, 4, 3], heads=[0, 2], layerNorm=False, detectorHidden=2)._shape()
    assert [(a, b) for kind, a, b in layout if kind == "linear"] == [(len(S.FEATURES), 5), (5, 4), (4, 3), (3, 2)]
    assert taps == (0, 4) and hidden == 2


@pytest.mark.parametrize("params, message", [
    ({"distanceLoss": "attraction"}, "attraction"), ({"widths": []}, "widths"), ({"heads": [5]}, "heads"), ({"distanceLoss": "other"}, "distance loss"),
    ({"distanceLoss": "repulsion", "margins": [1.0]}, "1 margins for 2 heads")])
def test_impossible_settings_are_rejected(flows, params, message):
    with pytest.raises(ValueError, match=message):
        FlowClassifier(**params).fit(flows)


def test_alignment_without_heads(flows):
    model = FlowClassifier(**SMALL | {"detectorHidden": 0, "distanceLoss": "attraction", "taskOnCopies": True, "epochs": 1}).fit(flows)
    row = model.transform(flows).first()
    assert row["prediction"] in (0, 1) and row["head_scores"] is None and row["flagged"] is None


def test_defences_are_compared_on_the_same_flows(spark, data_dir, tmp_path):
    folder, out = f"{data_dir}/sf0.001", str(tmp_path / "defences")
    found = training_jobs.defence_benchmark(spark, folder, out, epochs=1, hidden=8, detector_hidden=4, batch_size=128, pgd_steps=2).toPandas().set_index("defence")
    stored = Tables(spark, folder, out)
    assert set(found.index) == set(training_jobs.DEFENCES) and set(found.rows) == {stored.split("test").count()}
    assert found.loc["alignment", ["threshold", "tnr", "tpr"]].isna().all() and found.loc["detector", ["threshold", "tnr", "tpr"]].notna().all()
    rows = stored.test_rows.collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    for model_id, name in enumerate(training_jobs.DEFENCES, 1):
        forward = stored.models[model_id].network.forward(x)
        assert found.clean_accuracy[name] == pytest.approx((forward.logits.argmax(1) == y).mean())
        if forward.det_logits is not None:
            assert found.tnr[name] == pytest.approx((N.sigmoid(forward.det_logits).mean(1) <= found.threshold[name]).mean())
    assert spark.read.parquet(f"{out}/history.parquet").groupBy("defence").count().count() == 3
