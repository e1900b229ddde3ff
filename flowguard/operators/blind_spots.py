"""The kinds of traffic in which deployed models miss intrusions or raise false alarms."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard import schema as S
from flowguard.functions.columns import adv_score_mean, argmax, category_text, share
from flowguard.session import broadcast_bounded
from flowguard.sources.logs import SCORED_KEY, model_thresholds

COUNTS = ("intrusions", "benign", "missed", "false_alarms", "attacked", "evaded")


def blind_spots(scored: DataFrame, scored_flows: DataFrame, flows: DataFrame, meta: DataFrame) -> DataFrame:
    """Per model and combination of categorical values, at every level of detail, where null means any value:
    clean intrusions and benign flows, the shares of them classified wrongly, and the share of perturbed
    intrusions that pass both classifier and detector.

    Predictions are worked out before rows are shuffled, so logits stay where they are. Counts are added up
    by the full combination first; the coarser levels come from those few rows.
    """
    th = broadcast_bounded(model_thresholds(meta).select("model_id", "threshold"))
    rows = scored.select(*SCORED_KEY, "model_id", "label", argmax("logits").alias("prediction"), adv_score_mean("det_logits").alias("score")) \
        .dropDuplicates(list(SCORED_KEY)).join(th, "model_id", "left")
    flagged = F.coalesce(F.col("score") > F.coalesce("threshold", F.lit(0.5)), F.lit(False))
    clean, intrusion, quiet = F.col("is_adv") == 0, F.col("label") == 1, F.col("prediction") == 0
    conditions = (clean & intrusion, clean & ~intrusion, clean & intrusion & quiet, clean & ~intrusion & ~quiet, ~clean & intrusion, ~clean & intrusion & quiet & ~flagged)
    of = scored_flows.select("run_id", "row_id", *S.KEY).distinct()
    kinds = flows.select(*S.KEY, *[category_text(c).alias(c) for c in S.CATEGORICAL])
    counts = rows.join(of, ["run_id", "row_id"]).join(kinds, list(S.KEY)).groupBy("model_id", *S.CATEGORICAL) \
        .agg(*[F.count_if(condition).alias(name) for name, condition in zip(COUNTS, conditions)])
    levels = [["model_id", *kept] for n in range(len(S.CATEGORICAL) + 1) for kept in combinations(S.CATEGORICAL, n)]
    sums = counts.groupingSets(levels, "model_id", *S.CATEGORICAL).agg(*[F.sum(c).alias(c) for c in COUNTS])
    ratio = lambda part, whole, name: share(F.col(part), F.col(whole)).alias(name)
    return sums.select("model_id", *S.CATEGORICAL, "intrusions", "benign", ratio("missed", "intrusions", "missed_share"),
                       ratio("false_alarms", "benign", "false_alarm_share"), ratio("evaded", "attacked", "evaded_share"))
