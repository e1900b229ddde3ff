"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math

import duckdb

TABLES = ("flow_records", "scored_rows", "activations", "train_batches", "val_epochs",
          "model_meta", "model_weights", "model_features", "scored_flows")


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b, tol):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    return tuple((x is None, repr(x) if isinstance(x, (float, tuple)) else str(x)) for x in row)


def assert_same(spark_rows, spark_cols, duck_rows, duck_cols, tol=1e-9, keys=None):
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), (len(a), len(b))
    idx = keys or range(len(spark_cols))
    ka = sorted(a, key=lambda r: _key([r[i] for i in idx]))
    kb = sorted(b, key=lambda r: _key([r[i] for i in idx]))
    for x, y in zip(ka, kb):
        assert _close(x, y, tol), (x, y)
