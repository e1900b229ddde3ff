"""Repeatable uniform draws keyed on (seed, model, row, position).

A counter-based generator (SplitMix64 finalizer over a mixed key) gives the same draw for the
same key on any executor, after any retry and under any partitioning.
"""

from __future__ import annotations

import numpy as np

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(z: np.ndarray) -> np.ndarray:
    z = z.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        z ^= z >> np.uint64(30)
        z *= _M1
        z ^= z >> np.uint64(27)
        z *= _M2
        z ^= z >> np.uint64(31)
    return z


def uniform(seed: int, model_id: int, row_keys: np.ndarray, width: int) -> np.ndarray:
    """[n, width] draws in [0, 1) for rows identified by 64-bit keys."""
    with np.errstate(over="ignore"):
        base = _mix(np.uint64(seed & 0xFFFFFFFFFFFFFFFF) * _GOLDEN
                    + _mix(np.array([model_id & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64)))
        keys = _mix(row_keys.astype(np.int64).view(np.uint64) ^ base)
        pos = np.arange(width, dtype=np.uint64) * _GOLDEN
        z = _mix(keys[:, None] + pos[None, :])
    return (z >> np.uint64(11)).astype(np.float64) / float(1 << 53)
