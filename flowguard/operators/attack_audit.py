"""Whether measured robustness can be trusted: attacks across models, and values no real flow has.

Each is one Arrow pass over prepared flows in which every task adds up counts; only these are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.functions import network as N
from flowguard.functions.columns import share
from flowguard.functions.shipping import ship_package
from flowguard.operators.models import _matrix, _positions, perturb_rows
from flowguard.operators.prepare import ScalingStats
from flowguard.sources.catalog import SavedModel


def _added_up(rows: DataFrame, models: dict[int, SavedModel], count, key: list[str], columns: list[str]) -> DataFrame:
    """Sums over all rows of what ``count(models, x, y, keys)`` yields for a batch: (key, counts) pairs."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def run(batches):
        sums: dict = {}
        for batch in batches:
            x = _matrix(batch.column("features"), batch.num_rows, len(S.FEATURES))
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            for found, counts in count(shared.value, x, y, batch.column("row_key").to_numpy()):
                sums[found] = sums.get(found, 0) + np.asarray(counts, np.int64)
        yield pa.RecordBatch.from_pydict({name: pa.array([int(v[i]) for v in values], pa.int64()) for values, names in
                                          ((list(sums), key), (list(sums.values()), columns)) for i, name in enumerate(names)})

    parts = rows.select("features", "label", F.xxhash64(*S.KEY).alias("row_key")).mapInArrow(run, ", ".join(f"{c} long" for c in [*key, *columns]))
    return parts.groupBy(*key).agg(*[F.sum(c).alias(c) for c in columns])


def _copies(model: SavedModel, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """All features with one-step copies against the model; those it does not use stay clean."""
    positions, copies = _positions(model), x.copy()
    copies[:, positions] = N.fgsm(model.network, x[:, positions], y, model.eps, model.mask)
    return copies


def attack_transfer(rows: DataFrame, models: dict[int, SavedModel]) -> DataFrame:
    """For each ordered pair of models, how the target does on copies made against the source."""
    def count(models, x, y, keys):
        right = {mid: m.network.forward(x[:, _positions(m)], heads=False).logits.argmax(1) == y for mid, m in models.items()}
        for source, attacked in models.items():
            copies = _copies(attacked, x, y)
            for target, m in models.items():
                seen = m.network.forward(copies[:, _positions(m)])
                still = seen.logits.argmax(1) == y
                flagged = N.sigmoid(seen.det_logits).mean(1) > m.threshold if m.network.has_detectors else np.zeros(0)
                yield (source, target), (len(y), right[target].sum(), still.sum(), (right[target] & ~still).sum(), flagged.sum())

    columns = ["rows", "clean", "adv", "fooled", "flagged"]
    sums = _added_up(rows, models, count, ["source_model_id", "target_model_id"], columns)
    detectors = [mid for mid, m in models.items() if m.network.has_detectors]
    return sums.select("source_model_id", "target_model_id", "rows", share(F.col("clean"), F.col("rows")).alias("clean_accuracy"),
                       share(F.col("adv"), F.col("rows")).alias("adv_accuracy"), share(F.col("fooled"), F.col("clean")).alias("fooled_share"),
                       F.when(F.col("target_model_id").isin(detectors), share(F.col("flagged"), F.col("rows"))).alias("detection_rate"))


def feature_ranges(prepared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value of every feature, in standardized units."""
    n = range(len(S.FEATURES))
    row = prepared.agg(*[f(F.get("features", F.lit(i))) for f in (F.min, F.max) for i in n]).first()
    return np.array(row[: len(n)], float), np.array(row[len(n) :], float)


def attack_feasibility(rows: DataFrame, models: dict[int, SavedModel], ranges: tuple[np.ndarray, np.ndarray],
                       statistics: ScalingStats) -> DataFrame:
    """Per model and feature it may perturb, the share of copies pushed out of the training range.

    Only values that lie within the range in the clean flow count. ``raw_step`` is the size of a full step
    in the feature's own unit. Both sides are compared in standardized units, which keep the order.
    """
    low, high = ranges

    def count(models, x, y, keys):
        within = (x >= low) & (x <= high)
        for mid, m in models.items():
            copies = _copies(m, x, y)
            below, above = (within & (copies < low)).sum(0), (within & (copies > high)).sum(0)
            for place in _positions(m)[m.mask == 1].tolist():
                yield (mid, place), (len(y), below[place], above[place])

    sums = _added_up(rows, models, count, ["model_id", "place"], ["rows", "below", "above"])
    literal = lambda pairs: F.create_map(*[F.lit(v) for pair in pairs for v in pair])
    scale: Column = literal(enumerate(map(float, statistics.scale)))[F.col("place").cast("int")]
    eps: Column = literal((int(mid), float(m.eps)) for mid, m in models.items())[F.col("model_id")]
    return sums.select("model_id", F.get(F.array(*map(F.lit, S.FEATURES)), F.col("place").cast("int")).alias("feature"), "rows",
                       share(F.col("below"), F.col("rows")).alias("below_share"), share(F.col("above"), F.col("rows")).alias("above_share"),
                       (eps * scale).alias("raw_step"))


def worst_case_evasion(intrusions: DataFrame, models: dict[int, SavedModel]) -> DataFrame:
    """Per model, the shares of caught intrusions that slip past classifier and detector under each attack,
    and under whichever works; null where none is caught or the attack needs a detector."""
    def count(models, x, y, keys):
        for mid, m in models.items():
            def missed(rows):
                seen = m.network.forward(rows)
                quiet = seen.logits.argmax(1) == 0
                return quiet & (N.sigmoid(seen.det_logits).mean(1) <= m.threshold) if m.network.has_detectors else quiet

            aligned = x[:, _positions(m)]
            caught, evaded = ~missed(aligned), np.zeros((len(S.ATTACKS), len(y)), bool)
            for i, attack in enumerate(S.ATTACKS):
                if attack != "pgd_adaptive" or m.network.has_detectors:
                    evaded[i] = caught & missed(perturb_rows(m, aligned, y, keys, attack))
            yield (mid,), (len(y), caught.sum(), *evaded.sum(1), evaded.any(0).sum())

    sums = _added_up(intrusions, models, count, ["model_id"], ["rows", "caught", *S.ATTACKS, "worst"])
    of_caught = lambda name: share(F.col(name), F.col("caught"))
    detectors = [mid for mid, m in models.items() if m.network.has_detectors]
    return sums.select("model_id", "rows", "caught", of_caught("fgsm").alias("fgsm_evaded"), of_caught("pgd").alias("pgd_evaded"),
                       F.when(F.col("model_id").isin(detectors), of_caught("pgd_adaptive")).alias("adaptive_evaded"), of_caught("worst").alias("worst_evaded"))
