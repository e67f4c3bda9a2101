"""Drift of submitted videos against the videos that models are trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.dedup import first_appearance
from chartlake.operators.distances import largest_cumulative_gap, total_variation
from chartlake.schema import TRAINING_EXCLUDED_COUNTRY
from chartlake.session import materialize, temporary_tables

#: Inputs that both sides have: name, training column, request column.
NUMBERS = [("duration", "video_duration", "video_duration_sec"), ("subscribers", "channel_subscriber_count", "channel_subscriber_count"),
           ("channel_views", "channel_view_count", "channel_view_count"), ("channel_videos", "channel_video_count", "channel_video_count")]
CATEGORIES = [("category", "video_category_id", "video_category_id"), ("country", "video_trending_country", "country")]


def _number(name: str):
    """A count or duration; null when absent, NaN, infinite or negative."""
    value = F.col(name).cast("double")
    return F.when((value >= 0) & (value < float("inf")), value)


def _text(name: str):
    value = F.upper(F.trim(F.col(name).cast("string")))
    return F.when(value != "", value)


def _side(rows: DataFrame, side: int) -> DataFrame:
    """One row for each input of each video, with its number or its text."""
    at = side + 1
    inputs = [F.struct(F.lit(x[0]).alias("series"), _number(x[at]).alias("number"), F.lit(None).cast("string").alias("text")) for x in NUMBERS]
    inputs += [F.struct(F.lit(x[0]).alias("series"), F.lit(None).cast("double").alias("number"), _text(x[at]).alias("text")) for x in CATEGORIES]
    return rows.select(F.explode(F.array(*inputs)).alias("x")).select("x.*", F.lit(side).alias("side"))


def serving_drift(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """Missing shares and distance of each input, training videos against requests.

    Training videos are each video's first chart row outside the excluded country;
    every request counts, repeats too.  ``distance`` lies between 0 (the present values
    are distributed alike) and 1 (they are disjoint): for numbers the largest gap of
    the cumulative shares, for category and country the total variation.  It is null if
    a side has no present value.
    """
    sources = ["channel_subscriber_count", "channel_view_count", "channel_video_count", "video_duration", "video_category_id"]
    kept = snapshots.where(F.col("video_trending_country") != TRAINING_EXCLUDED_COUNTRY)
    videos = first_appearance(kept, sources, then=[F.col(c).desc_nulls_last() for c in sources])
    with temporary_tables(snapshots.sparkSession):
        rows = materialize(_side(videos, 0).unionByName(_side(requests, 1)), "drift_inputs")
        present = F.coalesce(F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
        missing = [F.avg(F.when(F.col("side") == side, (~present).cast("int"))).alias(name) for side, name in enumerate(("training_missing", "serving_missing"))]
        distances = largest_cumulative_gap(rows.select("series", F.col("number").alias("value"), "side")).unionByName(
            total_variation(rows.select("series", F.col("text").alias("value"), "side")))
        names = snapshots.sparkSession.createDataFrame([(x[0],) for x in [*NUMBERS, *CATEGORIES]], "series string")
        report = names.join(rows.groupBy("series").agg(*missing), "series", "left").join(distances, "series", "left")
        return materialize(report.select(F.col("series").alias("input"), "training_missing", "serving_missing", "distance"), "serving_drift", keep=True)
