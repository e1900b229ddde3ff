"""Small hand-computed cases, including odd rows (nulls, unseen values, ties, empty input)."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard.operators import activations as A
from flowguard.operators import prepare as P

SCORED = ("run_id long, row_id long, is_adv int, model_id long, label int, logits array<double>, "
          "det_logits array<double>, scored_at timestamp_ntz")
META = "model_id long, family string, threshold double, use_act_loss boolean, act_margin array<double>"


def scored_df(spark, rows):
    return spark.createDataFrame(rows, SCORED)


def meta_df(spark, rows=((1, "detector", None, True, [1.5]),)):
    return spark.createDataFrame(list(rows), META)


def test_vocabulary_and_codes(spark):
    train = spark.createDataFrame([("train", 1, "udp"), ("train", 2, "tcp"), ("train", 3, None),
                                   ("train", 4, "-")], "src string, id long, proto string")
    vocab = P.fit_vocabulary(train, ["proto"])
    got = {r["value"]: r["code"] for r in vocab.collect()}
    assert got == {"-": 0, "nan": 1, "tcp": 2, "udp": 3}
    test = spark.createDataFrame([("test", 1, "tcp"), ("test", 2, "irc"), ("test", 3, None)],
                                 "src string, id long, proto string")
    codes = test.select("id", *P.Vocabulary.collect(vocab).lookups(["proto"])).orderBy("id").select("proto_code").collect()
    assert [r[0] for r in codes] == [2, -1, 1]


def test_scaler_population_sd_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = P.fit_scaler(df, {"a": F.col("a"), "b": F.col("b")}, features=("a", "b"))
    assert stats.scale[1] == 1.0
    out = spark.createDataFrame([(3.0, 7.0)], "a double, b double") \
        .select(stats.standardized({"a": F.col("a"), "b": F.col("b")}).alias("f")).first()["f"]
    assert out[0] == pytest.approx(1.224745, abs=1e-6)
    assert out[1] == pytest.approx(2.0)


def test_scaler_rejects_non_finite(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "a double")
    with pytest.raises(ValueError):
        P.fit_scaler(df, {"a": F.col("a")}, features=("a",))


def test_split_quotas_largest_remainder():
    q = P.split_quotas({"a": 10, "b": 6, "c": 4})
    assert q == {"a": 7, "b": 4, "c": 3}
    with pytest.raises(ValueError):
        P.split_quotas({"a": 10, "b": 1})


def test_stratified_split_exact_and_repeatable(spark):
    rows = [("train", i, "x" if i < 10 else "y" if i < 16 else "z") for i in range(20)]
    df = spark.createDataFrame(rows, "src string, id long, attack_cat string")
    a = P.stratified_split(df).collect()
    b = P.stratified_split(df.repartition(3)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    counts = {}
    for r in a:
        counts[(r["attack_cat"], r["split"])] = counts.get((r["attack_cat"], r["split"]), 0) + 1
    assert counts == {("x", "train"): 7, ("x", "val"): 3, ("y", "train"): 4, ("y", "val"): 2,
                      ("z", "train"): 3, ("z", "val"): 1}


def test_epoch_batches_cover_each_row_once(spark):
    df = spark.createDataFrame([("train", i) for i in range(1100)], "src string, id long")
    b = P.epoch_batches(df, epochs=2, batch_size=512)
    sizes = {(r["epoch"], r["batch"]): r["count"] for r in b.groupBy("epoch", "batch").count().collect()}
    assert sizes == {(0, 0): 512, (0, 1): 512, (0, 2): 76, (1, 0): 512, (1, 1): 512, (1, 2): 76}
    assert b.select("src", "id", "epoch").distinct().count() == 2200


def _score_rows(spark, clean, adv):
    def logit(p):
        return math.log(p / (1 - p))
    rows = [(1, i, 0, 1, 0, [0.0, 0.0], [logit(p)], None) for i, p in enumerate(clean)]
    rows += [(1, i, 1, 1, 0, [0.0, 0.0], [logit(p)], None) for i, p in enumerate(adv)]
    return scored_df(spark, rows)


def test_activation_distances_and_losses(spark):
    rows = [(1, 0, 0, 0, [0.0, 0.0]), (1, 0, 1, 0, [1.0, 1.0]),
            (1, 1, 0, 0, [1.0, 1.0]), (1, 1, 1, 0, [1.0, 3.0]),
            (1, 2, 0, 0, [1.0, 1.0]),                        # orphan
            (1, 3, 0, 0, None), (1, 3, 1, 0, [1.0, 1.0])]    # null activation
    acts = spark.createDataFrame(rows, "run_id long, row_id long, is_adv int, layer int, activation array<double>")
    d, q = A.pair_distance(acts)
    assert sorted(r["d"] for r in d.collect()) == [1.0, 2.0]
    assert q.count() == 2
    assert A.repulsion_loss(acts, margins=(1.5,)).first()["repulsion_loss"] == pytest.approx(0.25)
    assert A.attraction_loss(acts).first()["attraction_loss"] == pytest.approx(1.5)
    p = A.layer_profile(acts).first()
    assert p["mean_d"] == pytest.approx(1.5) and p["scale"] == pytest.approx(0.707107, abs=1e-6)
    assert p["ratio"] == pytest.approx(3.0)
    with pytest.raises(ValueError):
        A.repulsion_loss(acts, margins=(0.5, 0.05))


VAL = "run_id long, epoch int, task_clean_acc double, second_acc double, search_id long, factor double, cand_pos int"


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.text(min_size=1, max_size=4), st.integers(min_value=2, max_value=10_000),
                       min_size=1, max_size=12))
def test_split_quotas_properties(strata):
    q = P.split_quotas(strata)
    total = sum(strata.values())
    n_val = (3 * total + 9) // 10
    assert set(q) == set(strata)
    assert sum(q.values()) == total - n_val
    for k, n in strata.items():
        exact = n * (total - n_val) / total
        assert math.floor(exact) <= q[k] <= math.floor(exact) + 1
        assert 0 <= q[k] <= n
