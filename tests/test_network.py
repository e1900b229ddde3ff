"""Kernel gradients against finite differences, attack laws and model-stage properties."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowguard.functions import network as N
from flowguard.operators import models as M
from flowguard.plans import model_jobs as MJ
from flowguard.plans.common import Tables
from flowguard.sources import catalog as C


def small_net(seed=0, family="detector"):
    rng = np.random.default_rng(seed)
    f, h, g, t = 6, 4, 3, 4

    def lin(i, o):
        return N.Layer("linear", rng.normal(size=(o, i)) / np.sqrt(i), rng.normal(size=o) * .1)

    def ln(w):
        return N.Layer("ln", 1 + .1 * rng.normal(size=w), .1 * rng.normal(size=w))
    if family == "alignment":
        bb = N.Sequential([lin(f, h), N.Layer("relu"), lin(h, h), N.Layer("relu"), lin(h, t), N.Layer("relu"), lin(t, 2)])
        return N.Network("alignment", bb, (2, 4), [])
    bb = N.Sequential([ln(f), lin(f, 2 * h), N.Layer("relu"), lin(2 * h, h), N.Layer("relu"), lin(h, t),
                       N.Layer("relu"), lin(t, 2)])
    heads = [N.Sequential([ln(w), lin(w, 2 * g), N.Layer("relu"), lin(2 * g, g), N.Layer("relu"), lin(g, 1)])
             for w in (2 * h, t)]
    return N.Network("detector", bb, (1, 5), heads)


@pytest.mark.parametrize("evade", [None, 1.0])
def test_input_gradient_finite_differences(evade):
    net = small_net()
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(5, 6)), rng.integers(0, 2, 5)

    def obj(xx):
        f = net.forward(xx)
        v = N.cross_entropy_rows(f.logits, y)
        if evade is not None:
            v = v - evade * N.sigmoid(f.det_logits).mean(1)
        return v.sum()
    g = net.input_gradient(x, y, evade_weight=evade)
    num = np.zeros_like(x)
    for i in range(5):
        for j in range(6):
            e = np.zeros_like(x)
            e[i, j] = 1e-6
            num[i, j] = (obj(x + e) - obj(x - e)) / 2e-6
    assert np.abs(g - num).max() < 1e-7


@pytest.mark.parametrize("family,act", [("detector", None), ("alignment", "attraction")])
def test_weight_gradient_finite_differences(family, act):
    net = small_net(family=family)
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(5, 6)), rng.integers(0, 2, 5)
    xa = x + 0.05 * rng.normal(size=x.shape)
    w = np.array([1.3, 0.8])
    used = 2.0 if family == "alignment" else 1.0
    spec = N.LossSpec(w, used * float(w[y].sum()), 5.0, family == "alignment", act, None, detach=False)
    grads, _ = N.loss_and_gradient(net, x, xa, y, spec)

    def total():
        _, s = N.loss_and_gradient(net, x, xa, y, spec)
        return s["task"] + s.get("det", 0) + s.get("act", 0)
    for key, arr in N.parameters(net).items():
        flat = arr.reshape(-1)
        for i in range(min(flat.size, 4)):
            old = flat[i]
            flat[i] = old + 1e-6
            up = total()
            flat[i] = old - 1e-6
            dn = total()
            flat[i] = old
            assert abs((up - dn) / 2e-6 - grads[key].reshape(-1)[i]) < 1e-6, key


def test_fgsm_hand_case():
    class Fixed:
        def input_gradient(self, x, y, evade_weight=None):
            return np.array([[-2.0, 0.0, 3.0]])
    out = N.fgsm(Fixed(), np.ones((1, 3)), np.zeros(1, int), 0.1, np.array([1.0, 1.0, 0.0]))
    assert np.allclose(out, [[0.9, 1.0, 1.0]])


def test_adaptive_with_zero_weight_is_pgd():
    net = small_net()
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(8, 6)), rng.integers(0, 2, 8)
    mask = np.array([1, 0, 1, 1, 1, 1.0])
    start = x + mask * rng.uniform(-0.1, 0.1, size=x.shape)
    a = N.pgd(net, x, y, 0.1, 3, 0.025, mask, start)
    b = N.pgd(net, x, y, 0.1, 3, 0.025, mask, start, evade_weight=0.0)
    assert np.array_equal(a, b)
    assert np.abs(a - x).max() <= 0.1 + 1e-9
    assert np.array_equal(a[:, 1], x[:, 1])


def test_catalog_reasons(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    got = {r["model_id"]: r["reason"] for r in MJ.model_catalog_check(spark, t.folder).collect()}
    assert sorted(v for v in got.values() if v) == ["bad_shape", "missing_feature", "missing_tensor", "unknown_family"]
    assert sum(1 for v in got.values() if v is None) == 3


def test_attack_laws_and_partition_independence(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    test = t.split("test")
    for attack in ("uniform", "pgd", "fgsm"):
        out = M.model_stage(test, t.models, "perturb", attack=attack)
        audit = {r["model_id"]: r for r in M.budget_audit(out, t.models).collect()}
        assert all(r["within"] and r["changed_masked"] == 0 for r in audit.values())
    a = M.model_stage(test, t.models, "perturb", attack="pgd").select("model_id", "src", "id", "features_adv")
    b = M.model_stage(test.repartition(5), t.models, "perturb", attack="pgd") \
        .select("model_id", "src", "id", "features_adv")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_adaptive_rejects_alignment(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    with pytest.raises(ValueError):
        M.model_stage(t.split("test"), t.models, "perturb", attack="pgd_adaptive")


def test_model_write_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    parts = {(r["model_id"], r["part"]): r["rows"] for r in MJ.model_write(spark, folder).collect()}
    t = Tables(spark, folder)
    for mid in t.valid_ids:
        n = t.weights.where(F.col("model_id") == mid).count()
        assert parts[(mid, "weights")] == n and parts[(mid, "meta")] == 1
    again = MJ.model_write(spark, folder).collect()
    assert len(again) == len(parts)


def test_weight_gradients_do_not_need_the_input_gradient():
    net = small_net()
    outs, caches = net.backbone.forward(np.random.default_rng(1).normal(size=(7, 6)))
    at = {len(outs) - 1: np.ones_like(outs[-1])}
    dx, full = net.backbone.backward(caches, at, want_params=True)
    none, alone = net.backbone.backward(caches, at, want_params=True, want_input=False)
    assert dx.shape == (7, 6) and none is None and full.keys() == alone.keys()
    for key, values in full.items():
        np.testing.assert_array_equal(values, alone[key])


def test_activations_lie_in_memory_column_by_column():
    net = small_net()
    x, y = np.random.default_rng(1).normal(size=(50, 6)), np.zeros(50, int)
    seen = net.forward(x)
    for array in (*seen.taps, seen.logits, net.input_gradient(x, y)):
        assert array.flags.f_contiguous and not array.flags.c_contiguous


def test_attacks_may_move_the_gain_of_the_first_norm():
    net = small_net()
    x, y = np.random.default_rng(1).normal(size=(50, 6)), np.arange(50) % 2
    moved = replace(net, backbone=N.without_gain(net.backbone))
    assert moved.backbone.layers[0].weight is None
    np.testing.assert_allclose(moved.forward(x).logits, net.forward(x).logits, atol=1e-12)
    for weight in (None, 1.0):
        np.testing.assert_allclose(moved.input_gradient(x, y, weight), net.input_gradient(x, y, weight), atol=1e-12)
    plain = small_net(family="alignment").backbone
    assert N.without_gain(plain) is plain


@pytest.mark.parametrize("steps", [1, 2, 9, 20, 21])
def test_attacks_take_no_steps_for_rows_that_only_alternate(steps, monkeypatch):
    net, mask = small_net(), np.array([1, 0, 1, 1, 1, 1.0])
    draw = np.random.default_rng(1)
    x, y = draw.normal(size=(300, 6)), np.arange(300) % 2
    start = x + mask * draw.uniform(-0.1, 0.1, size=x.shape)
    expected = start
    for _ in range(steps):
        expected = N.project_linf(x, expected, net.input_gradient(expected, y), 0.025, 0.1, mask)
    moved, gradient = [], N.Network.input_gradient
    monkeypatch.setattr(N.Network, "input_gradient", lambda self, rows, *a, **kw: moved.append(len(rows)) or gradient(self, rows, *a, **kw))
    np.testing.assert_allclose(N.pgd(net, x, y, 0.1, steps, 0.025, mask, start), expected, atol=1e-12)
    assert steps < 20 or sum(moved) < 0.8 * 300 * steps
