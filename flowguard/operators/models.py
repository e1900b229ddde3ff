"""Model stages: align, score, tap, perturb and evaluate flows with broadcast saved models.

Rows stream through one ``mapInArrow`` stage in Arrow batches; the validated models (bounded
by model size) are broadcast once. Every valid model is applied to each batch inside the
stage, so no join between flows and models is needed and the flow table is scanned once.
Filters and column selection happen before the stage, where the planner can push them into
the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.functions import network as N
from flowguard.functions.draws import uniform
from flowguard.functions.shipping import ship_package
from flowguard.sources.catalog import SavedModel

SEED = 42
#: Values of a layer that fit a processor's cache; attacks on more at once are slower.
CACHED_VALUES = 65536
#: Most rows that are attacked at once: a narrow network gains nothing from more.
MOST_ROWS = 1024
KEY_SCHEMA = "model_id bigint, src string, id bigint"


def _list_col(mat: np.ndarray) -> pa.Array:
    n, w = mat.shape
    offsets = pa.array(np.arange(0, n * w + 1, w, dtype=np.int32) if n else np.zeros(1, np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(mat).reshape(-1), pa.float64()))


def _matrix(col: pa.ChunkedArray | pa.Array, n: int, width: int) -> np.ndarray:
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, width)


def _positions(model: SavedModel, table_features=S.FEATURES) -> np.ndarray:
    idx = {f: i for i, f in enumerate(table_features)}
    return np.array([idx[f] for f in model.features], dtype=np.int64)


def _start(model: SavedModel, x, keys, seed):
    u = uniform(seed, model.model_id, keys, x.shape[1])
    return x + model.mask * (2.0 * u - 1.0) * model.eps


def rows_at_once(network: N.Network) -> int:
    """Rows to attack at once: the narrower the network, the more of them fit the cache."""
    widest = max(max(L.weight.shape) for L in network.backbone.layers if L.weight is not None)
    return min(max(CACHED_VALUES // widest, 1), MOST_ROWS)


def perturb_rows(model: SavedModel, x, y, keys, attack: str, seed: int = SEED) -> np.ndarray:
    """Adversarial copies of aligned rows ``x`` by attack name."""
    if len(x) > (most := rows_at_once(model.network)):
        parts = [slice(i, i + most) for i in range(0, len(x), most)]
        return np.concatenate([perturb_rows(model, x[p], y[p], keys[p], attack, seed) for p in parts])
    net, eps, mask = model.network, model.eps, model.mask
    if attack == "fgsm":
        return N.fgsm(net, x, y, eps, mask)
    if attack == "uniform":
        return _start(model, x, keys, seed)
    if attack == "step":
        x0 = _start(model, x, keys, seed)
        return N.project_linf(x, x0, net.input_gradient(x0, y), model.pgd_alpha, eps, mask)
    if attack == "pgd":
        return N.pgd(net, x, y, eps, model.pgd_steps, model.pgd_alpha, mask, _start(model, x, keys, seed))
    if attack == "pgd_adaptive":
        if not net.has_detectors:
            raise ValueError(f"model {model.model_id}: pgd_adaptive needs a model with detectors")
        return N.pgd(net, x, y, eps, model.pgd_steps, model.pgd_alpha, mask, _start(model, x, keys, seed),
                     evade_weight=model.evade_weight)
    raise ValueError(f"unknown attack {attack!r}")


def resolve_attack(model: SavedModel, attack: str) -> str:
    """``eval``/``train`` pick the model's configured attack; other names pass through."""
    name = model.eval_attack if attack == "eval" else model.train_attack if attack == "train" else attack
    if name not in (*S.ATTACKS, "uniform", "step"):
        raise ValueError(f"model {model.model_id}: unknown attack {name!r}")
    return name


# Output schemas by stage kind.
SCHEMAS = {
    "align": f"{KEY_SCHEMA}, features array<double>",
    "predict": f"{KEY_SCHEMA}, logits array<double>, prediction int",
    "activations": f"{KEY_SCHEMA}, layer int, activation array<double>",
    "detector_logits": f"{KEY_SCHEMA}, det_logits array<double>",
    "score": f"{KEY_SCHEMA}, logits array<double>, prediction int, adv_score double, flagged boolean",
    "perturb": f"{KEY_SCHEMA}, label int, attack string, features array<double>, features_adv array<double>",
    "copies": f"{KEY_SCHEMA}, is_adv int, label int, logits array<double>, det_logits array<double>",
    "outcomes": f"{KEY_SCHEMA}, label int, clean_prediction int, adv_prediction int, "
                "clean_score double, adv_score double",
}


def _stage_fn(kind: str, bmodels, attack: str, seed: int, n_table: int, carry: tuple = ()):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models: dict[int, SavedModel] = bmodels.value
        plan = [(m, _positions(m)) for m in models.values()]
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            X = _matrix(batch.column("features"), n, n_table)
            src = batch.column("src")
            ids = batch.column("id")
            y = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64) \
                if "label" in batch.schema.names else None
            keys = batch.column("row_key").to_numpy(zero_copy_only=False).astype(np.int64) \
                if "row_key" in batch.schema.names else None
            for model, pos in plan:
                x = X[:, pos]
                mid = pa.array(np.full(n, model.model_id, dtype=np.int64))
                cols = {"model_id": mid, "src": src, "id": ids}
                net = model.network
                if kind == "align":
                    cols["features"] = _list_col(x)
                elif kind in ("predict", "score"):
                    f = net.forward(x, heads=(kind == "score"))
                    cols["logits"] = _list_col(f.logits)
                    cols["prediction"] = pa.array(f.logits.argmax(axis=1).astype(np.int32))
                    if kind == "score":
                        if f.det_logits is not None:
                            s = N.sigmoid(f.det_logits).mean(axis=1)
                            cols["adv_score"] = pa.array(s)
                            cols["flagged"] = pa.array(s > model.threshold)
                        else:
                            cols["adv_score"] = pa.nulls(n, pa.float64())
                            cols["flagged"] = pa.nulls(n, pa.bool_())
                        cols.update({c: batch.column(c) for c in carry})
                elif kind == "detector_logits":
                    if not net.has_detectors:
                        continue
                    cols["det_logits"] = _list_col(net.forward(x).det_logits)
                elif kind == "activations":
                    f = net.forward(x, heads=False)
                    for layer, h in enumerate(f.taps):
                        yield pa.RecordBatch.from_pydict({
                            "model_id": mid, "src": src, "id": ids,
                            "layer": pa.array(np.full(n, layer, dtype=np.int32)),
                            "activation": _list_col(h)})
                    continue
                elif kind == "perturb":
                    name = resolve_attack(model, attack)
                    xa = perturb_rows(model, x, y, keys, name, seed)
                    cols.update(label=pa.array(y.astype(np.int32)), attack=pa.array([name] * n),
                                features=_list_col(x), features_adv=_list_col(xa))
                elif kind == "outcomes":
                    xa = perturb_rows(model, x, y, keys, resolve_attack(model, attack), seed)
                    f = net.forward(np.concatenate([x, xa]))
                    pred = f.logits.argmax(axis=1).astype(np.int32)
                    cols.update(label=pa.array(y.astype(np.int32)), clean_prediction=pa.array(pred[:n]),
                                adv_prediction=pa.array(pred[n:]))
                    if f.det_logits is not None:
                        s = N.sigmoid(f.det_logits).mean(axis=1)
                        cols.update(clean_score=pa.array(s[:n]), adv_score=pa.array(s[n:]))
                    else:
                        cols.update(clean_score=pa.nulls(n, pa.float64()), adv_score=pa.nulls(n, pa.float64()))
                    for c in carry:
                        cols[c] = batch.column(c)
                elif kind == "copies":
                    name = resolve_attack(model, attack)
                    xa = perturb_rows(model, x, y, keys, name, seed)
                    f = net.forward(np.concatenate([x, xa]))
                    cols = {"model_id": pa.array(np.full(2 * n, model.model_id, dtype=np.int64)),
                            "src": pa.concat_arrays([src, src]), "id": pa.concat_arrays([ids, ids]),
                            "is_adv": pa.array(np.r_[np.zeros(n), np.ones(n)].astype(np.int32)),
                            "label": pa.array(np.r_[y, y].astype(np.int32)),
                            "logits": _list_col(f.logits),
                            "det_logits": _list_col(f.det_logits) if f.det_logits is not None
                            else pa.nulls(2 * n, pa.list_(pa.float64()))}
                yield pa.RecordBatch.from_pydict(cols)
    return run


def model_stage(rows: DataFrame, models: dict[int, SavedModel], kind: str, attack: str = "eval",
                seed: int = SEED, n_table: int = len(S.FEATURES), carry: tuple = ()) -> DataFrame:
    """Apply every model to prepared rows (src, id, [label,] features) in one Arrow stage.

    ``carry`` names input columns copied unchanged to each output row (``outcomes`` and ``score``),
    so per-row attributes travel with the scores instead of being joined back later.
    """
    spark = rows.sparkSession
    ship_package(spark)
    if kind == "perturb" and attack == "pgd_adaptive":
        no_det = [m for m, v in models.items() if not v.network.has_detectors]
        if no_det:
            raise ValueError(f"pgd_adaptive needs models with detectors; not: {no_det}")
    if kind in ("perturb", "copies", "outcomes"):
        for m in models.values():
            resolve_attack(m, attack)
    if carry and kind not in ("outcomes", "score"):
        raise ValueError(f"the {kind} stage carries no input columns")
    cols = ["src", "id", "features"]
    if kind in ("perturb", "copies", "outcomes"):
        cols += ["label"]
    inp = rows.select(*cols, *carry, F.xxhash64("src", "id").alias("row_key"))
    schema = SCHEMAS[kind] + "".join(f", {c} {inp.schema[c].dataType.simpleString()}" for c in carry)
    bmodels = spark.sparkContext.broadcast(models)
    return inp.mapInArrow(_stage_fn(kind, bmodels, attack, seed, n_table, tuple(carry)), schema)


def mix_clean_adv(perturbed: DataFrame) -> DataFrame:
    """Two rows per perturbed row: is_adv 0 with the clean features, 1 with the copy.

    Built from the wide form by exploding a two-element array, so the input is scanned once.
    """
    two = F.explode(F.array(
        F.struct(F.lit(0).alias("is_adv"), F.col("features").alias("f")),
        F.struct(F.lit(1).alias("is_adv"), F.col("features_adv").alias("f"))))
    return perturbed.select("model_id", "src", "id", "label", two.alias("x")).select(
        "model_id", "src", "id", F.col("x.is_adv").alias("is_adv"), "label", F.col("x.f").alias("features"))


def budget_audit(perturbed: DataFrame, models: dict[int, SavedModel]) -> DataFrame:
    """Per model: the largest |features_adv - features|, whether it is within eps + 1e-5,
    and how many rows changed a masked position."""
    spark = perturbed.sparkSession
    info = spark.createDataFrame(
        [(m.model_id, float(m.eps), [float(v) for v in m.mask]) for m in models.values()],
        "model_id bigint, eps double, mask array<double>")
    diff = F.zip_with("features_adv", "features", lambda a, b: F.abs(a - b))
    masked_change = F.exists(F.zip_with(diff, F.col("mask"), lambda d, k: (k == 0) & (d > 0)), lambda v: v)
    per = perturbed.join(F.broadcast(info), "model_id").select(
        "model_id", "eps", F.array_max(diff).alias("m"), masked_change.alias("c"))
    agg = per.groupBy("model_id").agg(F.max("m").alias("max_change"), F.first("eps").alias("eps"),
                                      F.count_if("c").cast("long").alias("changed_masked"))
    return agg.select("model_id", "max_change", (F.col("max_change") <= F.col("eps") + 1e-5).alias("within"),
                      "changed_masked")


def align_stage(rows: DataFrame, orders: dict[int, list[int]]) -> DataFrame:
    """Reorder prepared feature vectors to each model's feature order.

    ``orders`` maps model_id to table positions (bounded by model count x feature count).
    """
    spark = rows.sparkSession
    ship_package(spark)
    border = spark.sparkContext.broadcast({k: np.asarray(v, dtype=np.int64) for k, v in orders.items()})
    n_table = len(S.FEATURES)

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            X = _matrix(batch.column("features"), n, n_table)
            for mid, pos in border.value.items():
                yield pa.RecordBatch.from_pydict({
                    "model_id": pa.array(np.full(n, mid, dtype=np.int64)), "src": batch.column("src"),
                    "id": batch.column("id"), "features": _list_col(X[:, pos])})
    return rows.select("src", "id", "features").mapInArrow(run, SCHEMAS["align"])
