"""Robustness reports against a direct computation from the stacked clean and perturbed copies."""

from pyspark.sql import functions as F

from flowguard.functions.columns import argmax, category_text
from flowguard.operators import models as M
from flowguard.plans import model_jobs as MJ
from flowguard.plans.common import Tables


def test_category_robustness_matches_copies(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {(r["model_id"], r["attack_cat"]): r for r in MJ.category_robustness(spark, folder).collect()}
    t = Tables(spark, folder)
    test = t.split("test")
    copies = M.model_stage(test, t.models, "copies", attack="eval") \
        .withColumn("ok", argmax("logits") == F.col("label"))
    th = {k: m.threshold for k, m in t.models.items()}
    wide = (copies.groupBy("model_id", "src", "id")
            .agg(F.max(F.when(F.col("is_adv") == 0, F.col("ok"))).alias("clean_ok"),
                 F.max(F.when(F.col("is_adv") == 1, F.col("ok"))).alias("adv_ok"),
                 F.max(F.when(F.col("is_adv") == 1, F.col("det_logits"))).alias("adv_det"))
            .join(test.select("src", "id", category_text("attack_cat").alias("attack_cat"), "label"),
                  ["src", "id"]))
    rows = wide.collect()
    assert len(got) == len({(r["model_id"], r["attack_cat"]) for r in rows})
    by = {}
    for r in rows:
        by.setdefault((r["model_id"], r["attack_cat"]), []).append(r)
    import math
    for key, rs in by.items():
        g = got[key]
        n = len(rs)
        assert g["rows"] == n
        assert math.isclose(g["intrusion_share"], sum(r["label"] for r in rs) / n)
        assert math.isclose(g["clean_accuracy"], sum(r["clean_ok"] for r in rs) / n)
        assert math.isclose(g["adv_accuracy"], sum(r["adv_ok"] for r in rs) / n)
        assert math.isclose(g["flipped_share"], sum(r["clean_ok"] and not r["adv_ok"] for r in rs) / n)
        if rs[0]["adv_det"] is None:
            assert g["adv_detected_share"] is None
        else:
            flags = [sum(1 / (1 + math.exp(-q)) for q in r["adv_det"]) / len(r["adv_det"]) > th[key[0]]
                     for r in rs]
            assert math.isclose(g["adv_detected_share"], sum(flags) / n)


def test_robustness_curve_matches_fgsm_copies(spark, data_dir):
    import dataclasses
    import math

    from flowguard.operators import robustness as R
    folder = f"{data_dir}/sf0.001"
    t = Tables(spark, folder)
    test = t.split("test")
    budgets = (0.0, 0.05, 0.2)
    got = {(r["model_id"], r["eps"]): r for r in R.robustness_curve(test, t.models, budgets).collect()}
    assert len(got) == len(t.models) * len(budgets)
    for e in budgets:
        models = {k: dataclasses.replace(m, eps=e) for k, m in t.models.items()}
        copies = M.model_stage(test, models, "copies", attack="fgsm").where(F.col("is_adv") == 1).collect()
        for mid, m in models.items():
            rs = [r for r in copies if r["model_id"] == mid]
            g = got[(mid, e)]
            assert g["rows"] == len(rs)
            ok = sum(max(range(2), key=lambda i: (r["logits"][i], -i)) == r["label"] for r in rs)
            assert math.isclose(g["accuracy"], ok / len(rs))
            if rs[0]["det_logits"] is None:
                assert g["detected_share"] is None
            else:
                flags = sum(sum(1 / (1 + math.exp(-q)) for q in r["det_logits"]) / 2 > m.threshold for r in rs)
                assert math.isclose(g["detected_share"], flags / len(rs))
