"""Models that are trained, saved and read again, flows from CSV files, and jobs over prepared flows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.functions import network as N
from flowguard.operators import prepare as P
from flowguard.plans import flow_jobs, model_jobs, training_jobs
from flowguard.plans.common import Tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_trained_models_can_score(spark, folder, tmp_path):
    out = str(tmp_path / "trained")
    training_jobs.fit_detector(spark, folder, out=out, epochs=1)
    t = Tables(spark, folder, out)
    assert t.models and set(t.models) == {k for k, m in Tables(spark, folder).models.items() if m.family == "detector"}
    assert all(m.config["epochs"] == 1 for m in t.models.values())
    rows = t.split("test").orderBy("src", "id").collect()
    table = np.array([r["features"] for r in rows])
    scored = model_jobs.score_from_saved(spark, folder, out)
    for mid, model in t.models.items():
        assert 0 < model.threshold < 1
        found = model.network.forward(table[:, [S.FEATURES.index(f) for f in model.features]])
        got = scored.where(F.col("model_id") == mid).orderBy("src", "id").collect()
        assert [r["prediction"] for r in got] == found.logits.argmax(1).tolist()
        assert [r["flagged"] for r in got] == (N.sigmoid(found.det_logits).mean(1) > model.threshold).tolist()


def write_csv(df, path):
    df.coalesce(1).write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(path))


def test_flows_from_csv(spark, folder, tmp_path):
    flows = Tables(spark, folder).flows
    columns = [f.name for f in S.FLOW_FILE_SCHEMA.fields]
    train, test = (flows.where(F.col("src") == src).select(*reversed(columns), F.lit(1).alias("other")) for src in ("train", "test"))
    write_csv(train, tmp_path / "train.csv")
    write_csv(test, tmp_path / "test.csv")
    read = flow_jobs.csv_scan(spark, str(tmp_path))
    assert read.schema.simpleString() == flow_jobs.csv_scan(spark, folder).schema.simpleString()
    assert read.exceptAll(flows).isEmpty() and flows.exceptAll(read).isEmpty()
    prepared, expected = (flow_jobs.stratified_split(spark, f) for f in (str(tmp_path), folder))
    assert prepared.exceptAll(expected).isEmpty() and prepared.count() == expected.count()

    for name, change, message in (("case", lambda d: d.withColumnRenamed("dur", "Dur"), "dur"), ("absent", lambda d: d.drop("rate"), "rate"),
                                  ("unreadable", lambda d: d.withColumn("spkts", F.lit("many")), "spkts")):
        (tmp_path / name).mkdir()
        for part, df in (("train", change(train)), ("test", test)):
            write_csv(df, tmp_path / name / f"{part}.csv")
        with pytest.raises(Exception, match=message):
            flow_jobs.csv_scan(spark, str(tmp_path / name)).collect()


@pytest.mark.parametrize("bits", [1, 8])
def test_split_takes_the_first_hashes_of_each_stratum(spark, monkeypatch, bits):
    monkeypatch.setattr(P, "MIN_SPLIT_BITS", bits)
    rows = [("train", i, None if i % 3 else "x") for i in range(3000)]
    df = spark.createDataFrame(rows, "src string, id long, attack_cat string")
    got = P.stratified_split(df).withColumn("h", P.seeded_hash(S.SPLIT_SEED, "src", "id")).collect()
    for stratum, quota in P.split_quotas({"x": 1000, "nan": 2000}).items():
        own = sorted((r["h"], r["id"], r["split"]) for r in got if (r["attack_cat"] or "nan") == stratum)
        assert [r[2] for r in own] == ["train"] * quota + ["val"] * (len(own) - quota)


def test_preparation_moves_no_features(spark, folder):
    t = Tables(spark, folder)
    plan = P.apply_preparation(t.flows, t.fitted)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan


def test_reports_over_prepared_flows(spark, folder):
    prepared = Tables(spark, folder).prepared.prepared.collect()
    train = [r for r in prepared if r["split"] == "train"]
    wide = {(r["src"], r["id"]): r for r in flow_jobs.select_features(spark, folder).collect()}
    assert len(wide) == len(prepared) and S.STRATUM not in next(iter(wide.values()))
    assert all([wide[r["src"], r["id"]][f] for f in S.FEATURES] == r["features"] for r in prepared)
    catalog = {r["feature"]: (r["pos"], r["mask"]) for r in flow_jobs.assemble_features(spark, folder).collect()}
    assert catalog == {f: (i, float(f not in S.CATEGORICAL)) for i, f in enumerate(S.FEATURES)}
    for r in flow_jobs.split_summary(spark, folder).collect():
        own = [p["label"] for p in prepared if p["split"] == r["split"]]
        assert (r["rows"], r["n_features"]) == (len(own), 42) and r["label_share"] == pytest.approx(np.mean(own))
    for r in flow_jobs.class_weights(spark, folder).collect():
        count = sum(p["label"] == r["label"] for p in train)
        assert r["count"] == count and r["weight"] == pytest.approx(len(train) / (2 * count))
    sample = P.head_sample(Tables(spark, folder).split("train"), k=7)
    first = Tables(spark, folder).split("train").withColumn("h", P.seeded_hash(S.SPLIT_SEED, F.lit("probe"), "src", "id")).collect()
    assert {r["id"] for r in sample.collect()} == {r["id"] for r in sorted(first, key=lambda r: r["h"])[:7]}


def test_perturbed_copies_and_their_report(spark, folder):
    t = Tables(spark, folder)
    copies = model_jobs.perturb(spark, folder)
    attacks = {r[0]: r[1] for r in copies.select("model_id", "attack").distinct().collect()}
    assert attacks == {mid: m.eval_attack for mid, m in t.models.items()}
    mixed = model_jobs.mix_clean_adv(spark, folder).collect()
    clean = {(r["src"], r["id"]): r["features"] for r in t.split("test").collect()}
    assert len(mixed) == 2 * len(clean) * len(t.models)
    for r in mixed:
        model = t.models[r["model_id"]]
        moved = np.abs(np.array(r["features"]) - np.array(clean[r["src"], r["id"]])[[S.FEATURES.index(f) for f in model.features]])
        assert moved.max() <= (model.eps + 1e-9 if r["is_adv"] else 0)
    labels = {(r["src"], r["id"]): r["label"] for r in t.split("test").collect()}
    right = {}
    for r in model_jobs.predict(spark, folder).where("src = 'test'").collect():
        right.setdefault(r["model_id"], []).append(r["prediction"] == labels[r["src"], r["id"]])
    for r in model_jobs.evaluate(spark, folder).collect():
        assert r["clean_accuracy"] == pytest.approx(np.mean(right[r["model_id"]]))


def test_released_detector_needs_no_training_flows(spark, folder, tmp_path):
    out, alone = str(tmp_path / "released"), tmp_path / "later"
    scored = training_jobs.release_detector(spark, folder, out, epochs=2, hidden=16, detector_hidden=8, batch_size=64, pgd_steps=3)
    alone.mkdir()
    Tables(spark, folder).flows.where("src = 'test'").write.parquet(str(alone / "flow_records.parquet"))
    again = training_jobs.score_release(spark, str(alone), out)
    assert scored.count() == Tables(spark, folder).split("test").count()
    assert scored.exceptAll(again).isEmpty() and scored.where("flagged <> (adv_score > threshold)").isEmpty()
    assert model_jobs.score_from_saved(spark, str(alone), out).count() == again.count()
    model = Tables(spark, folder, out).models[1]
    assert model.config["epochs"] == 2 and len(model.features) == len(S.FEATURES) and spark.read.parquet(f"{out}/history.parquet").count() == 2
    with pytest.raises(ValueError, match="hiden"):
        training_jobs.release_detector(spark, folder, hiden=16)
