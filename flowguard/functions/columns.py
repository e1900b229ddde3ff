"""Reusable column expressions: text of categories, scores, predictions and losses.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation where the planner allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowguard import schema as S


def category_text(col: Column | str) -> Column:
    """A categorical value as text, with null becoming the category ``"nan"``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(S.NULL_TEXT))


def sigmoid(x: Column) -> Column:
    """Logistic function; saturates to 0 or 1 for large |x| without NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def head_scores(det_logits: Column) -> Column:
    """Sigmoid of each detector head's logit."""
    return F.transform(det_logits, lambda q: F.lit(1.0) / (F.lit(1.0) + F.exp(-q)))


def adv_score_mean(det_logits: Column | str = "det_logits") -> Column:
    """Perturbation score: sigmoid of each head, then the mean over heads; null without heads."""
    d = F.col(det_logits) if isinstance(det_logits, str) else det_logits
    s = head_scores(d)
    return F.aggregate(s, F.lit(0.0), lambda a, b: a + b) / F.size(s)


def adv_score_max(det_logits: Column | str = "det_logits") -> Column:
    """Perturbation score as the largest head sigmoid; null without heads."""
    d = F.col(det_logits) if isinstance(det_logits, str) else det_logits
    return F.array_max(head_scores(d))


def adv_score(det_logits: Column | str = "det_logits", reduce: str = "mean") -> Column:
    if reduce == "mean":
        return adv_score_mean(det_logits)
    if reduce == "max":
        return adv_score_max(det_logits)
    raise ValueError(f"unknown score reduction: {reduce!r}")


def argmax(logits: Column | str = "logits") -> Column:
    """Index of the largest logit, the first one on a tie."""
    z = F.col(logits) if isinstance(logits, str) else logits
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """log(sum(exp(z))) - z[label], shifted by the largest logit so |z| up to ~700 is stable."""
    z = F.col(logits) if isinstance(logits, str) else logits
    y = F.col(label) if isinstance(label, str) else label
    m = F.array_max(z)
    lse = m + F.log(F.aggregate(z, F.lit(0.0), lambda a, v: a + F.exp(v - m)))
    return lse - F.element_at(z, y + 1)


def bce_with_logits(q: Column, target: Column) -> Column:
    """Binary cross-entropy of a logit against a 0/1 target, in its stable form."""
    return F.greatest(q, F.lit(0.0)) - q * target + F.log1p(F.exp(-F.abs(q)))


def ratio(num: Column, den: Column) -> Column:
    """num / den, with 0.0 for a zero denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def share(num: Column, den: Column) -> Column:
    """num / den, null for a zero denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def mean_sq_distance(a: Column, b: Column) -> Column:
    """mean over units of (b - a)^2; no square root."""
    sq = F.zip_with(a, b, lambda x, y: (y - x) * (y - x))
    return F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v) / F.size(sq)
