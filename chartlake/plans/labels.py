"""Trend labels: per-country median thresholds and a 0/1 label per row.

A row is trending when its views, likes and comments all reach its country's
thresholds.  Likes and comments use the country's medians; views use the
country's median scaled so that the base country (India) sits at 100,000
views.  The thresholds are one small aggregate; the label is a join of that
aggregate back onto the rows, which adaptive execution turns into a
broadcast once the aggregate's real size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.dedup import first_appearance
from chartlake.operators.quantiles import exact_quantiles, long_format
from chartlake.schema import (BASE_COUNTRY, BASE_VIEWS, SNAPSHOT_COLUMNS,
                              TRAINING_EXCLUDED_COUNTRY)
from chartlake.session import materialize, new_output_dir, temporary_tables

_MEDIAN_SOURCES = {
    "median_views": "video_view_count",
    "median_likes": "video_like_count",
    "median_comments": "video_comment_count",
}


def country_medians(rows: DataFrame, country_col: str = "video_trending_country",
                    exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Median views, likes and comments per country over every row given.

    ``exact`` uses the bounded exact quantile operator; otherwise a sketch
    whose rank error is at most n / ``accuracy``.  A country whose values are
    all null gets null.
    """
    data = rows.select(F.col(country_col).alias("country"), *_MEDIAN_SOURCES.values()) \
               .where(F.col("country").isNotNull())
    if exact:
        long = long_format(data, ["country"], list(_MEDIAN_SOURCES.values()))
        q = exact_quantiles(long, ["country", "series"], "value", [0.5], accuracy)
        wide = q.groupBy("country").agg(*[
            F.max(F.when(F.col("series") == src, F.col("quantile"))).alias(name)
            for name, src in _MEDIAN_SOURCES.items()])
    else:
        wide = data.groupBy("country").agg(*[
            F.percentile_approx(F.col(src).cast("double"), 0.5, accuracy).alias(name)
            for name, src in _MEDIAN_SOURCES.items()])
    return wide.select("country", *_MEDIAN_SOURCES)


def country_thresholds(medians: DataFrame, base_country: str = BASE_COUNTRY,
                       base_views: float = BASE_VIEWS) -> DataFrame:
    """Per-country thresholds from medians.

    view = median_views(c) / median_views(base) * base_views, in that order;
    like and comment thresholds are the medians.  The base median is a scalar
    subquery; the job fails when the base country is absent or has no views.
    """
    base = medians.where(F.col("country") == base_country).select("median_views").scalar()
    checked = F.when(base.isNull(), F.raise_error(
        F.lit(f"base country {base_country} has no median views")).cast("double")).otherwise(base)
    return medians.select(
        "country",
        (F.col("median_views") / checked * F.lit(base_views)).alias("view_threshold"),
        F.col("median_likes").alias("like_threshold"),
        F.col("median_comments").alias("comment_threshold"))


def with_labels(rows: DataFrame, thresholds: DataFrame,
                country_col: str = "video_trending_country") -> DataFrame:
    """Add ``will_trend``: 1 when all three counts reach the row's country
    thresholds; a null count or threshold gives 0."""
    th = thresholds.withColumnRenamed("country", "__th_country")
    joined = rows.join(th, F.col(country_col) == F.col("__th_country"), "left")
    hit = ((F.col("video_view_count") >= F.col("view_threshold"))
           & (F.col("video_like_count") >= F.col("like_threshold"))
           & (F.col("video_comment_count") >= F.col("comment_threshold")))
    return joined.withColumn("will_trend", F.coalesce(hit, F.lit(False)).cast("int")) \
                 .drop("__th_country", "view_threshold", "like_threshold", "comment_threshold")


def stored_thresholds(rows: DataFrame, exact: bool = True) -> DataFrame:
    """Thresholds from ``rows``, stored once (one row per country) so that
    every plan labelling rows reads them instead of recomputing medians."""
    medians = materialize(country_medians(rows, exact=exact), "medians")
    return materialize(country_thresholds(medians), "thresholds")


def label_all_rows(snapshots: DataFrame, exact: bool = True) -> DataFrame:
    """Every snapshot row with its label; thresholds from all rows."""
    return with_labels(snapshots, stored_thresholds(snapshots, exact))


def will_trend_label(snapshots: DataFrame) -> DataFrame:
    """Label of every row (copies kept) with its key and counts."""
    return label_all_rows(snapshots).select(
        "video_id", F.col("video_trending_country").alias("country"), "video_trending_date",
        "video_view_count", "video_like_count", "video_comment_count", "will_trend")


def rate_by_country(snapshots: DataFrame) -> DataFrame:
    """Rows and share of trending rows per country, by country."""
    return (will_trend_label(snapshots).where(F.col("country").isNotNull())
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("will_trend").alias("trend_rate"))
            .orderBy("country"))


def labels_per_video_country(labelled: DataFrame) -> DataFrame:
    """One label per (video, country): 1 when any of its rows is labelled 1."""
    return labelled.groupBy("video_id", "video_trending_country") \
                   .agg(F.max("will_trend").alias("will_trend"))


def with_written_back_labels(snapshots: DataFrame) -> DataFrame:
    """Every snapshot row (unchanged, copies kept) plus the label of its
    (video, country).

    The per-key label is a map-side combined aggregate joined back on the key;
    adaptive execution splits a hot key's side of the join.
    """
    per_key = labels_per_video_country(label_all_rows(snapshots))
    return snapshots.join(per_key, ["video_id", "video_trending_country"], "left") \
                    .select(*SNAPSHOT_COLUMNS, "will_trend")


def write_labelled_table(labelled: DataFrame, path: str) -> None:
    """Write a labelled snapshot table version, partitioned by country."""
    (labelled
     .write.mode("error").partitionBy("video_trending_country").parquet(path))


def label_writeback(spark: SparkSession, snapshots: DataFrame, path: str | None = None) -> DataFrame:
    """Write the labelled table as a new version and read it back.

    The medians and thresholds stored on the way are deleted."""
    out = path or new_output_dir(spark, "snapshots_labelled")
    with temporary_tables(spark):
        write_labelled_table(with_written_back_labels(snapshots), out)
    return spark.read.parquet(out).select(*SNAPSHOT_COLUMNS, "will_trend")


def label_job(spark: SparkSession, snapshots: DataFrame, path: str | None = None) -> DataFrame:
    """Whole labelling job: thresholds from all rows of all countries, labels,
    write-back by (video, country) into a new table version; returns the
    per-(video, country) labels read from the written table."""
    table = label_writeback(spark, snapshots, path)
    return (table.groupBy("video_id", F.col("video_trending_country").alias("country"))
            .agg(F.max("will_trend").cast("int").alias("will_trend")))


def training_rows(snapshots: DataFrame, columns: Sequence[str] | None = None, then: Sequence[Column] = ()) -> DataFrame:
    """First appearance per video among rows outside the excluded country.

    Stored once because labels, clip bounds and features all read these rows.
    With ``columns`` only these, the natural key and the counts are kept.  ``then``
    orders rows that :func:`first_appearance` leaves tied.
    """
    kept = snapshots.where(F.col("video_trending_country") != TRAINING_EXCLUDED_COUNTRY)
    return materialize(first_appearance(kept, columns, then), "training_rows")


def labelled_training_rows(snapshots: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Training rows with labels from thresholds computed on those rows only."""
    rows = training_rows(snapshots, columns)
    return with_labels(rows, stored_thresholds(rows))


def training_labels(snapshots: DataFrame) -> DataFrame:
    """One row per video: its training row's country, date and label."""
    return labelled_training_rows(snapshots, []).select(
        "video_id", F.col("video_trending_country").alias("country"),
        "video_trending_date", "will_trend")


def rate_by_category(snapshots: DataFrame) -> DataFrame:
    """Videos and trend rate per category on training labels, ascending."""
    return (labelled_training_rows(snapshots, ["video_category_id"]).where(F.col("video_category_id").isNotNull())
            .groupBy("video_category_id")
            .agg(F.count(F.lit(1)).alias("videos"), F.avg("will_trend").alias("trend_rate"))
            .orderBy("trend_rate", "video_category_id"))


def class_balance(snapshots: DataFrame) -> DataFrame:
    """Count and share of each label value on training labels."""
    counts = labelled_training_rows(snapshots, []).groupBy("will_trend") \
        .agg(F.count(F.lit(1)).alias("videos"))
    total = counts.agg(F.sum("videos")).scalar()
    return counts.select("will_trend", "videos", (F.col("videos") / total).alias("share")) \
                 .orderBy("will_trend")


def category_rate_by_country(snapshots: DataFrame) -> DataFrame:
    """Videos and trend rate per (category, country) on training labels."""
    rows = labelled_training_rows(snapshots, ["video_category_id"]).where(F.col("video_category_id").isNotNull())
    return (rows.groupBy("video_category_id", F.col("video_trending_country").alias("country"))
            .agg(F.count(F.lit(1)).alias("videos"), F.avg("will_trend").alias("trend_rate"))
            .orderBy("video_category_id", "country"))
