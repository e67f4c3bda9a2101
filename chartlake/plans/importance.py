"""Importance of each model input, by shuffling one at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.distances import ranking_auc
from chartlake.operators.shuffling import dealt_anew
from chartlake.plans.models import SCORE_COLUMNS, SCORE_INPUTS, Bundle, score_all, with_model_inputs
from chartlake.schema import FEATURE_FRAME_COLUMNS
from chartlake.session import materialize, temporary_tables

INPUTS = [c for c in FEATURE_FRAME_COLUMNS if c not in ("video_id", "will_trend")]
_UNTOUCHED = "untouched"


def _by_changed_scores() -> dict[tuple[str, ...], list[str]]:
    """The inputs, grouped by the base scores that depend on them."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for name in INPUTS:
        groups.setdefault(tuple(score for score in SCORE_COLUMNS if name in SCORE_INPUTS[score]), []).append(name)
    return groups


def _variants(rows: DataFrame, inputs: list[str], types: dict[str, str]) -> DataFrame:
    """Every row once for each of ``inputs``, named by ``series``, with that input's dealt value."""
    each = rows.withColumn("series", F.explode(F.array(*map(F.lit, inputs))))
    return each.withColumns({c: F.when(F.col("series") == c, F.col("dealt")[c].cast(types[c])).otherwise(F.col(c)) for c in inputs}).drop("dealt")


def feature_importance(test: DataFrame, bundle: Bundle, seed: int = 42) -> DataFrame:
    """AUC of the final probability on ``test`` rows, as they are and with the values of
    one input dealt anew among them.

    The given bundle scores every variant; nothing is fitted.  A base model scores only
    variants in which one of its own inputs is dealt anew: its other scores are those of
    the untouched rows.
    ``importance`` is the fall of the AUC, exactly 0 for an input that no model reads.
    The AUCs are null if a class is absent.  A null value is dealt like any other.
    """
    with temporary_tables(test.sparkSession):
        test = materialize(test.select("video_id", "will_trend", *INPUTS), "importance_rows")
        dealt = dealt_anew(test, "video_id", INPUTS, seed).groupBy("video_id").agg(
            F.map_from_entries(F.collect_list(F.struct("series", "value"))).alias("dealt"))
        plain = score_all(with_model_inputs(test), bundle)
        known = [c for c in SCORE_COLUMNS if c in plain.columns]
        plain = materialize(plain.select("video_id", "will_trend", "final_probability", *known), "untouched_scores")
        rows = materialize(test.join(dealt, "video_id").join(plain.select("video_id", *known), "video_id"), "dealt_rows")
        scores = [plain.select(F.lit(_UNTOUCHED).alias("series"), "final_probability", "will_trend")]
        for changed, inputs in _by_changed_scores().items():
            variants = _variants(rows.drop(*changed), inputs, dict(test.dtypes))
            scores.append(score_all(with_model_inputs(variants), bundle).select("series", "final_probability", "will_trend"))
        ranked = reduce(DataFrame.unionByName, scores).select("series", F.col("final_probability").alias("value"), F.col("will_trend").alias("side"))
        auc = materialize(ranking_auc(ranked), "shuffled_auc")
        untouched = auc.where(F.col("series") == _UNTOUCHED).select("auc").scalar()
        names = test.sparkSession.createDataFrame([(c,) for c in INPUTS], "series string")
        report = names.join(auc, "series", "left").select(F.col("series").alias("feature"), untouched.alias("test_auc"), F.col("auc").alias("shuffled_auc"))
        return materialize(report.withColumn("importance", F.col("test_auc") - F.col("shuffled_auc")), "feature_importance", keep=True).orderBy(F.desc("importance"), "feature")
