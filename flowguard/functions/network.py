"""Small dense networks in NumPy: forward pass, input gradients and weight gradients.

Used inside Arrow-batched Spark stages. Rows never interact (Linear, ReLU and LayerNorm act
per row), so any partitioning of rows gives the same per-row results, and weight gradients
are plain sums of per-partition partials when the loss normalizers are global constants.

Activations are (rows, width) arrays that lie in memory column by column. Layers are often only a few values
wide, and NumPy is several times faster along the many rows than along these.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np

LN_EPS = 1e-5
#: Attacks go on with the moving rows alone once these are at most this share: setting fewer aside saves less than the copying costs.
MOVING_SHARE = 0.75


@dataclass
class Layer:
    """kind: ``ln`` (weight = gain, or None for neither gain nor bias), ``linear`` (weight = (out, in) matrix) or ``relu``."""

    kind: str
    weight: np.ndarray | None = None
    bias: np.ndarray | None = None


@dataclass
class Sequential:
    layers: list[Layer]

    def forward(self, x: np.ndarray):
        outs, caches = [], []
        h = np.asfortranarray(x)
        for L in self.layers:
            if L.kind == "linear":
                caches.append(h)
                h = (L.weight @ h.T).T
                h += L.bias
            elif L.kind == "relu":
                caches.append(h > 0)
                h = h * caches[-1]  # half the time of a maximum
            elif L.kind == "ln":
                xhat = h - row_mean(h)
                inv = 1.0 / np.sqrt(row_mean(xhat * xhat) + LN_EPS)
                xhat *= inv
                caches.append((xhat, inv))
                h = xhat
                if L.weight is not None:
                    h = xhat * L.weight
                    h += L.bias
            else:
                raise ValueError(f"unknown layer kind {L.kind!r}")
            outs.append(h)
        return outs, caches

    def backward(self, caches, grads_at: dict[int, np.ndarray], want_params: bool = False, want_input: bool = True):
        """Gradient w.r.t. the input given gradients injected at layer outputs.

        Returns (dx, {(layer, param): grad}); dx is None when nothing reaches the input or it isn't wanted.
        """
        g = None
        pgrads: dict[tuple[int, str], np.ndarray] = {}
        for i in range(len(self.layers) - 1, -1, -1):
            if i in grads_at:
                g = grads_at[i] if g is None else g + grads_at[i]
            if g is None:
                continue
            L = self.layers[i]
            if L.kind == "linear":
                x_in = caches[i]
                if want_params:
                    pgrads[(i, "weight")] = g.T @ x_in
                    pgrads[(i, "bias")] = g.sum(axis=0)
                g = (L.weight.T @ g.T).T if i or want_input else None
            elif L.kind == "relu":
                g = g * caches[i]
            else:
                xhat, inv = caches[i]
                if want_params:
                    pgrads[(i, "gain")] = (g * xhat).sum(axis=0)
                    pgrads[(i, "bias")] = g.sum(axis=0)
                if not (i or want_input):
                    return None, pgrads
                u = g if L.weight is None else g * L.weight
                along = row_mean(u * xhat)
                u = u - row_mean(u)
                u -= xhat * along
                u *= inv
                g = u
        return g, pgrads


def without_gain(seq: Sequential) -> Sequential:
    """The same function of its input, with the gain and bias of a first LayerNorm moved into the linear layer after it."""
    if [L.kind for L in seq.layers[:2]] != ["ln", "linear"]:
        return seq
    norm, linear, *others = seq.layers
    moved = Layer("linear", linear.weight * norm.weight, linear.bias + linear.weight @ norm.bias)
    return Sequential([Layer("ln"), moved, *others])


def row_mean(h: np.ndarray) -> np.ndarray:
    """The mean of each row as a column; a product is several times faster than NumPy's mean of short rows."""
    return (h @ np.full(h.shape[1], 1.0 / h.shape[1]))[:, None]


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.ascontiguousarray(z.T)  # few classes and many rows: the long side is the fast one
    e = np.exp(e - e.max(axis=0))
    e /= e.sum(axis=0)
    return e.T


def sigmoid(q: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * q))


def cross_entropy_rows(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    m = z.max(axis=1, keepdims=True)
    lse = (m + np.log(np.exp(z - m).sum(axis=1, keepdims=True)))[:, 0]
    return lse - z[np.arange(len(y)), y]


@dataclass
class Forward:
    logits: np.ndarray
    taps: list[np.ndarray]
    det_logits: np.ndarray | None
    caches: list = field(repr=False, default_factory=list)
    head_caches: list = field(repr=False, default_factory=list)


@dataclass
class Network:
    """A backbone with taps (layer indices, pre-ReLU outputs) and optional detector heads.

    Head k reads tap k and ends in one logit.
    """

    family: str
    backbone: Sequential
    taps: tuple[int, ...]
    heads: list[Sequential]

    @property
    def has_detectors(self) -> bool:
        return bool(self.heads)

    def forward(self, x: np.ndarray, heads: bool = True) -> Forward:
        outs, caches = self.backbone.forward(x)
        taps = [outs[i] for i in self.taps]
        det, hcaches = None, []
        if heads and self.heads:
            qs = []
            for k, head in enumerate(self.heads):
                houts, hc = head.forward(taps[k])
                qs.append(houts[-1][:, 0])
                hcaches.append(hc)
            det = np.stack(qs, axis=1)
        return Forward(outs[-1], taps, det, caches, hcaches)

    def input_gradient(self, x: np.ndarray, y: np.ndarray, evade_weight: float | None = None) -> np.ndarray:
        """Per-row gradient of CE(logits, y), or of CE - w * mean_k sigmoid(q_k) when
        ``evade_weight`` is given (gradients then pass through the heads)."""
        f = self.forward(x, heads=evade_weight is not None)
        dz = softmax(f.logits)
        dz[np.arange(len(y)), y] -= 1.0
        grads_at = {len(self.backbone.layers) - 1: dz}
        if evade_weight is not None:
            if not self.heads:
                raise ValueError("a detector-aware attack needs a model with detectors")
            s = sigmoid(f.det_logits)
            dq = -evade_weight * s * (1.0 - s) / len(self.heads)
            for k, head in enumerate(self.heads):
                g_tap, _ = head.backward(f.head_caches[k], {len(head.layers) - 1: dq[:, k:k + 1]})
                i = self.taps[k]
                grads_at[i] = grads_at[i] + g_tap if i in grads_at else g_tap
        dx, _ = self.backbone.backward(f.caches, grads_at)
        return dx


# ---------------------------------------------------------------------------------------
# Attacks
# ---------------------------------------------------------------------------------------

def fgsm(net: Network, x, y, eps, mask):
    return x + eps * mask * np.sign(net.input_gradient(x, y))


def project_linf(x, x_adv, grad, alpha, eps, mask):
    """One masked signed step of size alpha, then x + clamp(x_adv - x, -eps, eps)."""
    moved = np.sign(grad)
    moved *= alpha * mask
    moved += x_adv
    moved -= x
    np.clip(moved, -eps, eps, out=moved)
    moved += x
    return moved


def pgd(net: Network, x, y, eps, steps, alpha, mask, start, evade_weight=None):
    """``steps`` projected signed-gradient steps from ``start``; returns the last iterate.

    A step depends on the iterate alone. So a row that is back where it was two steps before, as most are once they
    reach the budget's edge, only alternates from then on: its last iterate is known, and it takes no further steps.
    """
    net = replace(net, backbone=without_gain(net.backbone))
    x, x_adv = np.asfortranarray(x), np.asfortranarray(start)
    last, places, before = np.empty_like(x_adv), np.arange(len(x)), None
    for left in range(int(steps) - 1, -1, -1):
        after = project_linf(x, x_adv, net.input_gradient(x_adv, y, evade_weight=evade_weight), alpha, eps, mask)
        if left and before is not None:
            moving = (after != before).T.any(axis=0)
            if np.count_nonzero(moving) <= MOVING_SHARE * len(moving):
                last.T[:, places[~moving]] = rows_of(x_adv if left % 2 else after, ~moving).T
                if not moving.any():
                    return last
                x, x_adv, after = (rows_of(a, moving) for a in (x, x_adv, after))
                y, places = y[moving], places[moving]
        before, x_adv = x_adv, after
    last[places] = x_adv
    return last


def rows_of(a: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chosen rows, in memory column by column."""
    return a.T.take(np.flatnonzero(chosen), axis=1).T


# ---------------------------------------------------------------------------------------
# Training loss and its weight gradient
# ---------------------------------------------------------------------------------------

@dataclass
class LossSpec:
    """Global normalizers and settings of the training loss.

    ``task_norm`` is sum(w_y) over the rows the task loss uses, ``n_rows`` the number of
    clean rows; both are totals over the whole table so per-partition partials just add.
    """

    class_weights: np.ndarray
    task_norm: float
    n_rows: float
    task_on_adv: bool = False
    act: str | None = None          # "repulsion", "attraction" or None
    margins: tuple[float, ...] | None = None
    lambda_det: float = 1.0
    lambda_act: float = 1.0
    detach: bool = True


def loss_and_gradient(net: Network, x, x_adv, y, spec: LossSpec):
    """Partial loss sums and weight gradients of task + det + act over one block of rows.

    Returns (grads {(head, layer, param): array}, stats dict of partial sums).
    """
    b = len(y)
    xb = np.concatenate([x, x_adv])
    yb = np.concatenate([y, y])
    f = net.forward(xb, heads=True)
    last = len(net.backbone.layers) - 1
    w = spec.class_weights[yb]
    used = np.ones(2 * b, bool) if spec.task_on_adv else np.r_[np.ones(b, bool), np.zeros(b, bool)]
    ce = cross_entropy_rows(f.logits, yb)
    dz = softmax(f.logits)
    dz[np.arange(2 * b), yb] -= 1.0
    dz *= (w * used / spec.task_norm)[:, None]
    grads_at = {last: dz}
    stats = {"task": float((w * used * ce).sum() / spec.task_norm)}
    pred = f.logits.argmax(axis=1)
    stats["task_clean_correct"] = int((pred[:b] == y).sum())
    stats["task_adv_correct"] = int((pred[b:] == y).sum())
    grads: dict[tuple[int, int, str], np.ndarray] = {}
    if net.heads:
        t = np.r_[np.zeros(b), np.ones(b)]
        det = 0.0
        for k, head in enumerate(net.heads):
            q = f.det_logits[:, k]
            det += float((np.maximum(q, 0) - q * t + np.log1p(np.exp(-np.abs(q)))).sum() / (2 * spec.n_rows))
            dq = spec.lambda_det * (sigmoid(q) - t) / (2 * spec.n_rows)
            g_tap, pg = head.backward(f.head_caches[k], {len(head.layers) - 1: dq[:, None]}, True, not spec.detach)
            for (layer, param), v in pg.items():
                grads[(k + 1, layer, param)] = v
            if not spec.detach:
                i = net.taps[k]
                grads_at[i] = grads_at[i] + g_tap if i in grads_at else g_tap
        stats["det"] = det
        score = sigmoid(f.det_logits).mean(axis=1)
        stats["score"] = score
    if spec.act:
        act = 0.0
        for k, i in enumerate(net.taps):
            h = f.taps[k]
            hc, ha = h[:b], h[b:]
            width = h.shape[1]
            diff = ha - hc
            d = (diff ** 2).mean(axis=1)
            g_adv = spec.lambda_act * 2.0 * diff / (spec.n_rows * width)
            if spec.act == "repulsion":
                m = spec.margins[k]
                active = (m - d) > 0
                act += float(np.maximum(m - d, 0).sum() / spec.n_rows)
                g_adv = -g_adv * active[:, None]
                g_clean = np.zeros_like(g_adv)
            else:
                act += float(d.sum() / spec.n_rows)
                g_clean = -g_adv
            g = np.concatenate([g_clean, g_adv])
            grads_at[i] = grads_at[i] + g if i in grads_at else g
        stats["act"] = act
    _, pg = net.backbone.backward(f.caches, grads_at, want_params=True, want_input=False)
    for (layer, param), v in pg.items():
        grads[(0, layer, param)] = v
    return grads, stats


def parameters(net: Network) -> dict[tuple[int, int, str], np.ndarray]:
    """All weights by (head, layer, param); head 0 is the backbone."""
    out = {}
    for h, seq in enumerate([net.backbone, *net.heads]):
        for i, L in enumerate(seq.layers):
            if L.kind == "linear":
                out[(h, i, "weight")] = L.weight
                out[(h, i, "bias")] = L.bias
            elif L.kind == "ln":
                out[(h, i, "gain")] = L.weight
                out[(h, i, "bias")] = L.bias
    return out
