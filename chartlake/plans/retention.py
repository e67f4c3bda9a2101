"""Distinct channels of any months under any dashboard filter, without the history.

``summaries`` hold one set sketch of channel ids per month, country and category.
Sketches of sets can be united and intersected, and uniting a sketch with a part of
itself changes nothing: new rows, also repeated ones, are simply summarized and appended.
Sets of up to 16,384 channels are counted exactly, larger ones within about 2 %.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.session import materialize

#: Filter value for no restriction.
EVERY = "All"

#: Logarithm of the number of entries that a sketch keeps.
LOG_ENTRIES = 14


def add_channel_summaries(rows: DataFrame, path: str) -> None:
    """Append the summaries of ``rows`` (the whole history or only new rows) to those at ``path``."""
    rows.groupBy(F.trunc("video_trending_date", "month").alias("month"), F.col("video_trending_country").alias("country"), F.col("video_category_id").alias("category")) \
        .agg(F.theta_sketch_agg("channel_id", LOG_ENTRIES).alias("channels")).write.mode("append").parquet(path)


def distinct_channels(summaries: DataFrame, months: Sequence | None = None, countries: Sequence[str] | None = None, categories: Sequence[str] | None = None) -> int:
    """Distinct channels in the given months, countries and categories together; ``None`` is no restriction."""
    for name, wanted in (("month", months), ("country", countries), ("category", categories)):
        if wanted is not None:
            summaries = summaries.where(F.col(name).isin(list(wanted)))
    return summaries.agg(F.theta_sketch_estimate(F.theta_union_agg("channels", LOG_ENTRIES))).first()[0] or 0


def _with_every(code: str):
    """The filter values that a stored code counts under."""
    return F.explode(F.array_distinct(F.array(F.coalesce(F.col(code), F.lit(EVERY)), F.lit(EVERY))))


def channel_retention(spark: SparkSession, path: str) -> DataFrame:
    """Per month, country and category (or 'All'): the channels on the charts, and those of
    them that were there under the same filter in the month before.

    Rows without a category, and codes stored as 'All', count only under 'All'."""
    cells = spark.read.parquet(path).where("month IS NOT NULL")
    filters = cells.withColumn("country", _with_every("country")).withColumn("category", _with_every("category"))
    keys = ["month", "country", "category"]
    sets = materialize(filters.groupBy(*keys).agg(F.theta_union_agg("channels", LOG_ENTRIES).alias("channels")), "channel_sets")
    before = sets.select(F.add_months("month", 1).alias("month"), "country", "category", F.col("channels").alias("earlier"))
    again = F.when(F.col("earlier").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("channels", "earlier")))
    return sets.join(before, keys, "left").select(*keys, F.theta_sketch_estimate("channels").alias("channels"), F.coalesce(again, F.lit(0).cast("bigint")).alias("returning_channels")) \
        .where("channels > 0").orderBy(*keys)
