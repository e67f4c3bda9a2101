"""Whether a model's probabilities hold, overall and for parts of the videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.format import confidence_bucket
from chartlake.operators.distances import ranking_auc
from chartlake.session import materialize


def model_report(scored: DataFrame) -> DataFrame:
    """Per group of scored videos: their number, how many trend, the mean probability and the AUC.

    ``scored`` has ``final_probability``, ``will_trend``, ``country`` and
    ``video_category_id``.  The groups are all videos, the confidence bands, the countries
    and the categories; a null country or category is in no group.  ``auc`` is null where a
    group lacks trending or other videos."""
    p = F.col("final_probability")
    groups = {"all": F.lit("All"), "confidence": confidence_bucket(p), "country": F.col("country"), "category": F.col("video_category_id")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in groups.items()]))
    rows = materialize(scored.select(each.alias("series"), "will_trend", p).where("series.value IS NOT NULL"), "scored_groups")
    auc = ranking_auc(rows.select("series", p.alias("value"), F.col("will_trend").alias("side")))
    hits = F.sum("will_trend").cast("bigint")
    return (rows.groupBy("series").agg(F.count(F.lit(1)).alias("videos"), hits.alias("trending_videos"), F.avg("will_trend").alias("trend_rate"), F.avg(p).alias("mean_probability"))
            .join(auc, "series", "left").select("series.*", "videos", "trending_videos", "trend_rate", "mean_probability", "auc").orderBy("dimension", "value"))
