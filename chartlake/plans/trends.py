"""How videos move through the charts: decay of attention, overlap of countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.dedup import counts_desc, first_per_key
from chartlake.schema import COUNT_COLUMNS, NATURAL_KEY


def trend_decay(snapshots: DataFrame) -> DataFrame:
    """Counts of each video on every charted day in a country, by days since its
    first one there, with the change since the charted day before.

    Of rows that share video, country and day, the one with the highest counts is
    taken, so a window holds at most one row per calendar day.
    """
    days = first_per_key(snapshots.select(*NATURAL_KEY, *COUNT_COLUMNS), NATURAL_KEY, counts_desc())
    charted = Window.partitionBy("video_id", "video_trending_country").orderBy("video_trending_date")
    names = {"views": "video_view_count", "likes": "video_like_count", "comments": "video_comment_count"}
    return days.select(
        "video_id", F.col("video_trending_country").alias("country"),
        F.datediff("video_trending_date", F.min("video_trending_date").over(charted)).alias("day"),
        *[F.col(c).alias(name) for name, c in names.items()],
        *[(F.col(c) - F.lag(c).over(charted)).alias(f"new_{name}") for name, c in names.items()])


def _pairs(entries: Column) -> Column:
    """Every two entries of a sorted array, each pair once, as (a, b)."""
    return F.flatten(F.transform(entries, lambda a, i: F.transform(
        F.slice(entries, i + 2, F.size(entries)), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def country_overlap(snapshots: DataFrame) -> DataFrame:
    """Videos that the charts of two countries share, their part of all videos in
    either chart, and which country charted them first.

    Pairs are formed within one video, from its first day in each country; there
    are never more entries than countries.
    """
    first_days = (snapshots.where(F.col("video_trending_country").isNotNull())
                  .groupBy("video_id", F.col("video_trending_country").alias("country"))
                  .agg(F.min("video_trending_date").alias("day")))
    per_video = first_days.groupBy("video_id").agg(F.sort_array(F.collect_list(F.struct("country", "day"))).alias("charts"))
    a, b = F.col("pair.a"), F.col("pair.b")
    shared = (per_video.select(F.explode(_pairs(F.col("charts"))).alias("pair"))
              .groupBy(a["country"].alias("country_a"), b["country"].alias("country_b"))
              .agg(F.count(F.lit(1)).alias("shared_videos"), F.count_if(a["day"] < b["day"]).alias("a_first"),
                   F.count_if(a["day"] > b["day"]).alias("b_first"), F.count_if(a["day"].eqNullSafe(b["day"])).alias("same_day")))
    videos = first_days.groupBy("country").agg(F.count(F.lit(1)).alias("videos"))
    every = (videos.agg(F.sort_array(F.collect_list(F.struct("country", "videos"))).alias("charts"))
             .select(F.explode(_pairs(F.col("charts"))).alias("pair"))
             .select(a["country"].alias("country_a"), b["country"].alias("country_b"), (a["videos"] + b["videos"]).alias("both")))
    return (every.join(shared, ["country_a", "country_b"], "left")
            .fillna(0, ["shared_videos", "a_first", "b_first", "same_day"])
            .select("country_a", "country_b", "shared_videos",
                    (F.col("shared_videos") / (F.col("both") - F.col("shared_videos"))).alias("overlap"), "a_first", "b_first", "same_day")
            .orderBy("country_a", "country_b"))
