"""Clauses that jobs promise about broken or repeated input."""

import os

import pytest
from pyspark.sql import functions as F

from flowguard.operators.activations import activation_loss_by_model
from flowguard.plans import flow_jobs, model_jobs
from flowguard.session import read_upserted, upsert_table


def test_null_numeric_feature_fails(spark, data_dir, tmp_path):
    flows = spark.read.parquet(f"{data_dir}/sf0.001/flow_records.parquet")
    flows.withColumn("dur", F.when(F.col("id") > 5, F.col("dur"))).write.parquet(str(tmp_path / "flow_records.parquet"))
    with pytest.raises(ValueError, match="dur"):
        flow_jobs.fill_missing(spark, str(tmp_path))


def test_null_margin_fails(spark):
    pairs = spark.createDataFrame([(1, 1, a, layer, [1.0 * a]) for a in (0, 1) for layer in (0, 1)],
                                  "run_id long, row_id long, is_adv int, layer int, activation array<double>")
    runs = spark.createDataFrame([(1, 9)], "run_id long, model_id long")
    meta = spark.createDataFrame([(9, "detector", True, [None, 0.5])], "model_id long, family string, use_act_loss boolean, act_margin array<double>")
    with pytest.raises(Exception, match="null"):
        activation_loss_by_model(pairs, runs, meta).collect()


def test_upserts_keep_what_they_cannot_read(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda *r: spark.createDataFrame(list(r), "k long, v string")
    upsert_table(rows((1, "a"), (2, "b")), path, ["k"])
    upsert_table(rows((2, "c"), (3, "d")), path, ["k"])
    assert sorted(map(tuple, read_upserted(spark, path).collect())) == [(1, "a"), (2, "c"), (3, "d")]
    first, second = sorted(os.listdir(path))
    os.mkdir(f"{path}/version-00000003-broken")  # a write that broke off
    assert read_upserted(spark, path).count() == 3
    for name in os.listdir(f"{path}/{second}"):
        if name.startswith("part-"):
            with open(f"{path}/{second}/{name}", "wb") as file:
                file.write(b"damaged")
    with pytest.raises(Exception):
        upsert_table(rows((4, "e")), path, ["k"])
    assert sorted(os.listdir(path)) == [first, second, "version-00000003-broken"]


def test_scores_belong_to_their_input(spark, data_dir):
    model_jobs.score_from_saved(spark, f"{data_dir}/sf0.01").count()
    small = model_jobs.score_from_saved(spark, f"{data_dir}/sf0.001")
    assert small.count() == model_jobs.predict(spark, f"{data_dir}/sf0.001").where("src = 'test'").count()
