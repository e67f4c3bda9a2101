"""The whole daily run: ingest, quarantine and labels of the grown table.

One run feeds three tables.  Landed items that cannot be ingested faithfully go to
the quarantine table, the others' new natural keys to the snapshot table, and the
labels of all its rows to a new version of the labelled table.  Running it again
over the same landings changes none of their contents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.plans.ingest import flatten_videos, normalized_country, quarantine_reasons, stage_new_rows, write_table
from chartlake.plans.labels import label_writeback
from chartlake.session import folder_exists, materialize, temporary_tables
from chartlake.sources.tables import read_stored_snapshots

_COUNTS = ["items", "invalid", "added", "table_rows", "trending_rows"]


def quarantine_new_items(rejected: DataFrame, path: str) -> None:
    """Append the rejected items whose ``landing_id`` the quarantine table lacks.

    Items without an id (unreadable lines) are known by their text."""
    spark = rejected.sparkSession
    if folder_exists(spark, path):
        key = F.xxhash64(*[F.to_json(F.struct(c)) for c in ("landing_id", "unreadable") if c in rejected.columns])
        known = spark.read.schema(rejected.schema).parquet(path).select(key.alias("__known")).distinct()
        rejected = rejected.join(known, key == F.col("__known"), "left_anti")
    with temporary_tables(spark):
        materialize(rejected, "rejected_items").write.mode("append").parquet(path)


def daily_refresh(spark: SparkSession, videos: DataFrame, channels: DataFrame, table_path: str,
                  quarantine_path: str, labelled_path: str) -> DataFrame:
    """Add the valid landed items to the snapshot table at ``table_path``, set the
    others aside, and label every row of the grown table.

    Of each natural key that the table lacks, the item landed latest is added.
    ``labelled_path`` must be new: it becomes the next version of the labelled table.

    Returns one row per country of the landings and the table: ``items`` landed,
    ``invalid``, ``added`` and ``skipped`` ones (which add up to ``items``), the
    table's rows after the run and those that trend.  Rows without a country have a
    row of their own.
    """
    checked = quarantine_reasons(videos)
    valid = F.size("reasons") == 0
    with temporary_tables(spark):
        landed = materialize(checked.groupBy(normalized_country().alias("country")).agg(
            F.count(F.lit(1)).alias("items"), F.count_if(~valid).alias("invalid")), "landed_counts")
        quarantine_new_items(checked.where(~valid), quarantine_path)
        new = stage_new_rows(spark, flatten_videos(checked.where(valid), channels), table_path)
        country = F.col("video_trending_country").alias("country")
        added = materialize(new.groupBy(country).agg(F.count(F.lit(1)).alias("added")), "added_counts")
        write_table(new, table_path, ["video_trending_country"], mode="append")
        table = label_writeback(spark, read_stored_snapshots(spark, table_path), labelled_path).groupBy(country).agg(
            F.count(F.lit(1)).alias("table_rows"), F.count_if(F.col("will_trend") == 1).alias("trending_rows"))
        both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [landed, added, table])
        report = both.groupBy("country").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTS])
        return materialize(report.select("country", "items", "invalid", "added", (F.col("items") - F.col("invalid") - F.col("added")).alias("skipped"),
                                         "table_rows", "trending_rows"), "refresh_report", keep=True).orderBy("country")
