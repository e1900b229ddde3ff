"""Reasons for single predictions: the features without which the model would be less sure."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowguard import schema as S
from flowguard.functions.shipping import ship_package
from flowguard.operators.models import KEY_SCHEMA, _matrix, _positions
from flowguard.sources.catalog import SavedModel

EXPLAINED = f"{KEY_SCHEMA}, prediction int, margin double, reasons array<string>, contributions array<double>"


def contributions(model: SavedModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prediction and margin of each row, and by how much the margin falls with each feature at its training mean."""
    def margins(rows):
        logits = model.network.forward(rows, heads=False).logits
        return logits[:, 1] - logits[:, 0]

    ahead, falls = margins(x), np.empty(x.shape)
    prediction = (ahead > 0).astype(np.int32)
    sign = np.where(prediction, 1.0, -1.0)
    for place in range(x.shape[1]):
        without = x.copy()
        without[:, place] = 0.0
        falls[:, place] = sign * (ahead - margins(without))
    return prediction, sign * ahead, falls


def explain_predictions(rows: DataFrame, models: dict[int, SavedModel], most: int = 3) -> DataFrame:
    """For each model and row, up to ``most`` features that speak most for the prediction, largest first.

    Contributions are rounded to six decimals; only positive ones count, and equal ones stand in the
    model's feature order. One Arrow pass; each model runs once for every feature.
    """
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        for batch in batches:
            table = _matrix(batch.column("features"), batch.num_rows, len(S.FEATURES))
            for mid, model in shared.value.items():
                prediction, margin, falls = contributions(model, table[:, _positions(model)])
                falls = np.round(falls, 6)
                order = np.argsort(-falls, axis=1, kind="stable")[:, :most]
                kept = [[p for p in places if row[p] > 0] for places, row in zip(order.tolist(), falls)]
                yield pa.RecordBatch.from_pydict({
                    "model_id": pa.array(np.full(batch.num_rows, mid, np.int64)), "src": batch.column("src"), "id": batch.column("id"),
                    "prediction": pa.array(prediction), "margin": pa.array(margin),
                    "reasons": pa.array([[model.features[p] for p in places] for places in kept], pa.list_(pa.string())),
                    "contributions": pa.array([row[places].tolist() for places, row in zip(kept, falls)], pa.list_(pa.float64()))})

    return rows.select(*S.KEY, "features").mapInArrow(run, EXPLAINED)
