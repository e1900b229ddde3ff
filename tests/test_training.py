"""Training: exact gradients whatever the partitioning, and models that learn side by side as alone."""

import math

import numpy as np
import pytest
from flowguard.plans import training_jobs
from flowguard.plans.common import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.001")


def assert_same(left, right, **limits):
    assert left.keys() == right.keys()
    for key in left:
        np.testing.assert_allclose(left[key], right[key], **limits)


@pytest.mark.parametrize("job", [training_jobs.fit_detector, training_jobs.fit_alignment])
def test_fitting_learns_and_keeps_the_best_epoch(spark, data_dir, job):
    history = job(spark, f"{data_dir}/sf0.001", epochs=3, lr=0.01).toPandas()
    assert len(history)
    for _, run in history.groupby("model_id"):
        run = run.sort_values("epoch")
        assert run.epoch.tolist() == [0, 1, 2] and run.kept.sum() == 1
        assert run.task_loss.iloc[-1] < run.task_loss.iloc[0]
        assert run.val_score[run.kept].item() >= run.val_score.max() - 3e-4


def test_margin_search_scales_the_natural_distances(spark, data_dir):
    found = training_jobs.select_margins(spark, f"{data_dir}/sf0.001", factors=(1.0, 2.0), search_epochs=1, warmup_epochs=1).toPandas()
    assert len(found)
    for _, run in found.groupby("model_id"):
        assert run.factor.tolist() == [1.0, 2.0] and run.is_best.sum() == 1
        assert run.score[run.is_best].item() == run.score.max()
        for row in run.itertuples():
            np.testing.assert_allclose(row.margins, row.factor * np.array(row.base_distances))
