"""Dashboard figures: filters, key figures, rankings, shares, timeline, grids.

Each figure is a function of the snapshot history and the dashboard's two
filters (a country code and a category id, or ``'All'``).  Figures marked
"unique videos" count each video once, picking its row in export-file order
(charts by country name, then earliest date, then higher counts).  Rankings
end in ``orderBy(...).limit(k)``, which plans a bounded top-k per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.format import compact_number
from chartlake.operators.dedup import unique_videos as _unique_videos
from chartlake.operators.distributions import equal_width_histogram
from chartlake.schema import COUNTRY_CODES, SNAPSHOT_COLUMNS

ALL = "All"


def dashboard_filter(snapshots: DataFrame, country: str = ALL, category: str = ALL) -> DataFrame:
    """Rows whose country and category equal the choices ('All' = no filter).

    Equality filters reach the Parquet scan and prune country partitions.
    """
    out = snapshots
    if country != ALL:
        out = out.where(F.col("video_trending_country") == F.lit(country))
    if category != ALL:
        out = out.where(F.col("video_category_id") == F.lit(category))
    return out.select(*SNAPSHOT_COLUMNS)


def filter_options(snapshots: DataFrame) -> DataFrame:
    """Distinct non-null country codes and category ids offered as choices."""
    countries = snapshots.select(F.lit("country").alias("filter"),
                                 F.col("video_trending_country").alias("value"))
    categories = snapshots.select(F.lit("category").alias("filter"),
                                  F.col("video_category_id").alias("value"))
    return (countries.unionByName(categories).where(F.col("value").isNotNull())
            .distinct().orderBy("filter", "value"))


def unique_videos(snapshots: DataFrame, country: str = ALL, category: str = ALL,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per video after the filters, in export-file order.

    With ``columns`` only these, the natural key and the counts are read."""
    return _unique_videos(dashboard_filter(snapshots, country, category), columns)


def kpi_cards(snapshots: DataFrame, country: str = ALL, category: str = ALL) -> DataFrame:
    """Unique videos, mean views and likes, distinct channel titles."""
    u = unique_videos(snapshots, country, category, columns=["channel_title"])
    return u.agg(
        F.count(F.lit(1)).alias("trending_videos"),
        F.avg("video_view_count").alias("avg_views"),
        F.avg("video_like_count").alias("avg_likes"),
        F.count_distinct("channel_title").alias("unique_channels"))


def kpi_formatted(snapshots: DataFrame, country: str = ALL, category: str = ALL) -> DataFrame:
    """Key figures as compact text ('1.2M', '2K', '999')."""
    k = kpi_cards(snapshots, country, category)
    figures = ["trending_videos", "avg_views", "avg_likes", "unique_channels"]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("figure"), F.col(f).cast("double").alias("value")) for f in figures]))
    return k.select(pairs.alias("p")).select("p.figure", "p.value") \
            .withColumn("text", compact_number("value"))


def _ranked_counts(df: DataFrame, key: str, count_name: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(count_name).desc(), F.col(key).asc()))


def category_counts(snapshots: DataFrame, country: str = ALL, category: str = ALL) -> DataFrame:
    """Unique videos per category, most first."""
    return _ranked_counts(unique_videos(snapshots, country, category, columns=["video_category_id"]), "video_category_id", "videos")


def category_counts_all(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows per category over all rows, most first."""
    return _ranked_counts(snapshots, "video_category_id", "rows")


def country_counts(snapshots: DataFrame, country: str = ALL, category: str = ALL) -> DataFrame:
    """Unique videos per country, each video counted in its first file's country."""
    return _ranked_counts(unique_videos(snapshots, country, category, columns=[]), "video_trending_country", "videos")


def category_share(snapshots: DataFrame, country: str = ALL, category: str = ALL) -> DataFrame:
    """Percent share of each category among unique videos (null category left out).

    The total is a scalar subquery, not an unpartitioned window.
    """
    counts = unique_videos(snapshots, country, category, columns=["video_category_id"]).where(F.col("video_category_id").isNotNull()) \
        .groupBy("video_category_id").agg(F.count(F.lit(1)).alias("videos"))
    total = counts.agg(F.sum("videos")).scalar()
    return counts.select("video_category_id", "videos",
                         (F.lit(100.0) * F.col("videos") / total).alias("share_pct")) \
                 .orderBy(F.col("videos").desc(), "video_category_id")


def _top_k(counts: DataFrame, key: str, count_name: str, k: int) -> DataFrame:
    """The first k of a ranked count table with rank 1..k.

    The limit runs first, so the numbering window sees at most k rows.
    """
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(count_name).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_name)


def category_share_top8(snapshots: DataFrame, k: int = 8) -> DataFrame:
    """The k largest categories over all rows with their percent of those k."""
    counts = snapshots.where(F.col("video_category_id").isNotNull()) \
        .groupBy("video_category_id").agg(F.count(F.lit(1)).alias("rows"))
    top = _top_k(counts, "video_category_id", "rows", k)
    sum_w = Window.partitionBy(F.lit(1))
    return top.select("rank", "video_category_id", "rows",
                      (F.lit(100.0) * F.col("rows") / F.sum("rows").over(sum_w)).alias("share_pct")) \
              .orderBy("rank")


def top_channels(snapshots: DataFrame, country: str = ALL, category: str = ALL,
                 k: int = 10, by: str = "channel_title") -> DataFrame:
    """The k channel titles with most unique videos (equal titles merge)."""
    u = unique_videos(snapshots, country, category, columns=[by]).where(F.col(by).isNotNull())
    counts = u.groupBy(by).agg(F.count(F.lit(1)).alias("videos"))
    return _top_k(counts, by, "videos", k).orderBy("rank")


def top_channels_all(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The k channel titles with most snapshot rows overall."""
    counts = snapshots.where(F.col("channel_title").isNotNull()) \
        .groupBy("channel_title").agg(F.count(F.lit(1)).alias("rows"))
    return _top_k(counts, "channel_title", "rows", k).orderBy("rank")


def trending_timeline(snapshots: DataFrame, country: str = ALL, category: str = ALL) -> DataFrame:
    """Snapshot rows per trending date after the filters, copies included."""
    return (dashboard_filter(snapshots, country, category)
            .groupBy("video_trending_date").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("video_trending_date"))


def category_country_matrix(snapshots: DataFrame) -> DataFrame:
    """Rows per category (rows) and chart country (columns), 0 where absent.

    The pivot values are given, so no extra job looks them up.
    """
    rows = snapshots.where(F.col("video_category_id").isNotNull()
                           & F.col("video_trending_country").isNotNull())
    m = rows.groupBy("video_category_id").pivot("video_trending_country", COUNTRY_CODES).count()
    return m.select("video_category_id",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTRY_CODES]) \
            .orderBy("video_category_id")


def views_histogram(snapshots: DataFrame, country: str = ALL, category: str = ALL,
                    bins: int = 40) -> DataFrame:
    """Equal-width distribution of views among unique videos."""
    u = unique_videos(snapshots, country, category, columns=[])
    return equal_width_histogram(u, [], "video_view_count", bins, count_name="videos").orderBy("bin")


def views_likes_grid(snapshots: DataFrame, country: str = ALL, category: str = ALL,
                     bins: int = 20) -> DataFrame:
    """Views against likes of unique videos as a count grid per country.

    Bin edges come from the global min and max (one scalar subquery); only
    non-empty cells are returned, so the result is bounded by
    countries x bins x bins.
    """
    u = unique_videos(snapshots, country, category, columns=[]).where(
        F.col("video_view_count").isNotNull() & F.col("video_like_count").isNotNull()) \
        .select("video_trending_country", F.col("video_view_count").cast("double").alias("v"),
                F.col("video_like_count").cast("double").alias("l"))
    bounds = u.agg(F.struct(F.min("v").alias("v_min"), F.max("v").alias("v_max"),
                            F.min("l").alias("l_min"), F.max("l").alias("l_max"))).scalar()
    v_min, v_max = bounds.getField("v_min"), bounds.getField("v_max")
    l_min, l_max = bounds.getField("l_min"), bounds.getField("l_max")

    def bin_of(x, lo, hi):
        w = (hi - lo) / F.lit(float(bins))
        return F.when(w == 0, F.lit(0)).otherwise(
            F.least(F.floor((x - lo) / w), F.lit(bins - 1))).cast("int")

    return (u.select("video_trending_country", bin_of(F.col("v"), v_min, v_max).alias("view_bin"),
                     bin_of(F.col("l"), l_min, l_max).alias("like_bin"))
            .groupBy("video_trending_country", "view_bin", "like_bin")
            .agg(F.count(F.lit(1)).alias("videos"))
            .orderBy("video_trending_country", "view_bin", "like_bin"))


def approx_unique_channels(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct channel ids per country and day (HyperLogLog++,
    relative standard deviation ``rsd``), mergeable across partitions."""
    return (snapshots.groupBy("video_trending_country", "video_trending_date")
            .agg(F.approx_count_distinct("channel_id", rsd).alias("channels"))
            .orderBy("video_trending_country", "video_trending_date"))


def date_normalize(snapshots: DataFrame) -> DataFrame:
    """Publish and trending instants truncated to their UTC day."""
    return snapshots.select(
        "video_id", "video_trending_country",
        F.to_date(F.col("video_published_at")).alias("published_day"),
        F.col("video_trending_date").alias("trending_day"))


def row_sample(snapshots: DataFrame, n: int = 5) -> DataFrame:
    """A reproducible sample of n rows: the n smallest by a content hash.

    The hash covers every column, so the choice does not depend on
    partitioning; ``orderBy(...).limit(n)`` keeps n rows per task before
    the final merge.
    """
    h = F.xxhash64(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    order = [h.asc(), *[F.col(c).asc_nulls_last() for c in SNAPSHOT_COLUMNS]]
    return snapshots.select(*SNAPSHOT_COLUMNS).orderBy(*order).limit(n)


def column_profile(snapshots: DataFrame) -> DataFrame:
    """Each column's position, type and non-null count, with the row count.

    One aggregate pass counts every column.
    """
    fields = snapshots.schema.fields
    counts = snapshots.agg(F.count(F.lit(1)).alias("__rows"),
                           *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    entries = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, f in enumerate(fields)]))
    return counts.select(entries.alias("e"), F.col("__rows").alias("rows")).select(
        F.col("e.position").cast("int").alias("position"), "e.column_name", "e.data_type",
        F.col("e.non_null").cast("bigint").alias("non_null"), F.col("rows").cast("bigint").alias("rows")) \
        .orderBy("position")


def trend_streaks(snapshots: DataFrame) -> DataFrame:
    """Runs of consecutive trending days per video and country.

    Copies and repeated keys collapse to distinct (video, country, day)
    first (a map-side combined aggregate), so each window partition holds at
    most one row per calendar day of a video's chart life.  Days minus their
    rank within the partition is constant along a run (gaps and islands).
    """
    days = snapshots.where(F.col("video_trending_country").isNotNull()) \
        .groupBy("video_id", "video_trending_country", "video_trending_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("video_id", "video_trending_country").orderBy("video_trending_date")
    island = F.date_sub(F.col("video_trending_date"), F.row_number().over(w).cast("int"))
    runs = days.withColumn("_island", island).groupBy("video_id", "video_trending_country", "_island").agg(
        F.min("video_trending_date").alias("streak_start"),
        F.max("video_trending_date").alias("streak_end"),
        F.count(F.lit(1)).alias("days"))
    return runs.select("video_id", F.col("video_trending_country").alias("country"),
                       "streak_start", "streak_end", "days")


def cross_country_reach(snapshots: DataFrame) -> DataFrame:
    """Per video: countries it trended in, first and last trending day and
    the span between them in days."""
    agg = snapshots.groupBy("video_id").agg(
        F.count_distinct("video_trending_country").alias("countries"),
        F.min("video_trending_date").alias("first_trending_date"),
        F.max("video_trending_date").alias("last_trending_date"))
    return agg.withColumn("span_days", F.datediff("last_trending_date", "first_trending_date"))


def publish_to_trend_lag(snapshots: DataFrame) -> DataFrame:
    """Hours from publishing to a video's first chart day in each country,
    summarized per category: videos and exact quartiles of the lag.

    The lag runs to midnight UTC of the first trending day, so it is negative
    when a video was published later that day (or its publish time is after
    the chart date).
    """
    from chartlake.operators.quantiles import wide_quantiles
    first = (snapshots.where(F.col("video_trending_country").isNotNull())
             .groupBy("video_id", "video_trending_country")
             .agg(F.min("video_trending_date").alias("first_day"),
                  F.min("video_published_at").alias("published_at"),
                  F.min("video_category_id").alias("video_category_id")))
    lag = first.where(F.col("video_category_id").isNotNull()).select(
        "video_category_id",
        ((F.unix_micros(F.to_timestamp("first_day")) - F.unix_micros("published_at")) / F.lit(3.6e9))
        .alias("lag_hours"))
    q = wide_quantiles(lag, ["video_category_id"], "lag_hours", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    counts = lag.groupBy("video_category_id").agg(F.count(F.lit(1)).alias("videos"))
    return counts.join(q.drop("n"), "video_category_id", "left") \
                 .select("video_category_id", "videos", "q1", "median", "q3").orderBy("video_category_id")


def channel_chart_share(snapshots: DataFrame) -> DataFrame:
    """Each channel's share of chart rows per country and month."""
    rows = snapshots.where(F.col("video_trending_country").isNotNull()).withColumn(
        "month", F.date_format("video_trending_date", "yyyy-MM"))
    per_channel = rows.groupBy("channel_id", "video_trending_country", "month") \
        .agg(F.count(F.lit(1)).alias("rows"))
    totals = rows.groupBy("video_trending_country", "month").agg(F.count(F.lit(1)).alias("_total"))
    return per_channel.join(totals, ["video_trending_country", "month"]).select(
        "channel_id", F.col("video_trending_country").alias("country"), "month", "rows",
        (F.col("rows") / F.col("_total")).alias("share"))
