"""Jobs with the Spark ML estimator."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.estimator import FlowClassifier, FlowClassifierModel
from flowguard.plans.common import Tables
from flowguard.session import run_dir

log = logging.getLogger("flowguard")

#: A network with a detector head on each of its three hidden layers.
THREE_HEADS = {"widths": [96, 48, 24], "heads": [0, 1, 2], "detectorHidden": 16}


def own_network(spark: SparkSession, folder: str, out: str | None = None, **params) -> DataFrame:
    """Train a network of one's own shape with detectors, save it with its preparation, load it and score the test flows.

    ``params`` are those of :class:`FlowClassifier`; without them, the network is that of THREE_HEADS. The
    model is saved in ``out``, a new folder unless given.
    """
    flows = Tables(spark, folder).flows
    out = out or run_dir(spark, "own_network")
    FlowClassifier(**(THREE_HEADS | params)).fit(flows).save(out)
    log.info("the trained network is in %s", out)
    scored = FlowClassifierModel.load(out).transform(flows.where(F.col(S.SOURCE) == S.TEST_SRC))
    return scored.select("src", "id", F.col(S.LABEL).cast("int").alias(S.LABEL), "prediction", "head_scores", "adv_score", "flagged")
