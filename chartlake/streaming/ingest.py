"""Incremental ingest of landed video items with Structured Streaming.

Landed files are read as a stream with the declared nested schema.  Each
micro-batch is flattened with the run's channel items (a static table),
reduced to the earliest landing per natural key, and appended to the
country-partitioned table only for keys the table does not hold yet.  The
anti-join against the table's own keys makes a replayed micro-batch (after a
failure between the append and the checkpoint commit) write nothing, and
re-deliveries of a key, however late, add nothing.  The checkpoint keeps the
stream's file offsets, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions.numeric import count_or_zero
from chartlake.operators.dedup import first_per_key
from chartlake.plans.ingest import flatten_videos, normalized_country, write_table
from chartlake.schema import NATURAL_KEY, SNAPSHOT_COLUMNS
from chartlake.session import folder_exists, materialize, temporary_tables
from chartlake.sources.landing import stream_channel_items, stream_video_items
from chartlake.sources.tables import read_stored_snapshots

#: Columns of the streamed table: the landing id, then the snapshot columns.
STREAM_TABLE_COLUMNS = ["landing_id", *SNAPSHOT_COLUMNS]


def earliest_per_key(flat: DataFrame) -> DataFrame:
    """The earliest-landed flattened item per natural key (then lowest landing id)."""
    order = [F.col("landed_at").asc(), F.col("landing_id").asc()]
    return first_per_key(flat, NATURAL_KEY, order, tie_break=False)


def append_batch(batch: DataFrame, channels: DataFrame, table_path: str) -> None:
    """Append a micro-batch's new natural keys to the table."""
    spark = batch.sparkSession
    fresh = earliest_per_key(flatten_videos(batch, channels)).select(*STREAM_TABLE_COLUMNS)
    if folder_exists(spark, table_path):
        bounds = batch.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
        if bounds["lo"] is None:
            return
        existing = read_stored_snapshots(spark, table_path).where(F.col("video_trending_date").between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
        fresh = fresh.join(existing.select(*NATURAL_KEY), NATURAL_KEY, "left_anti")
    write_table(fresh, table_path, ["video_trending_country"], mode="append")


def start_ingest_stream(spark: SparkSession, landing_path: str, channels: DataFrame,
                        table_path: str, checkpoint_path: str, fmt: str = "parquet",
                        available_now: bool = True, max_files_per_trigger: int | None = None
                        ) -> StreamingQuery:
    """Start the incremental ingest; ``available_now`` processes what has
    landed and stops."""
    items = stream_video_items(spark, landing_path, fmt, max_files_per_trigger)
    writer = (items.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, _batch_id: append_batch(df, channels, table_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _channel_pairs(spark: SparkSession, video_path: str, channel_path: str, fmt: str, lateness: str, wait: str) -> DataFrame:
    """Each streamed video item with every channel item of its run that lands within
    ``wait`` of it, or with none once both streams have passed that time by ``lateness``."""
    videos = stream_video_items(spark, video_path, fmt).withWatermark("landed_at", lateness)
    channels = stream_channel_items(spark, channel_path, fmt).withWatermark("landed_at", lateness)
    video, channel = F.struct(*videos.columns).alias("video"), F.struct(*channels.columns).alias("channel")
    videos = videos.select(video, F.col("snippet.channelId").alias("channel_id"), "run_date", normalized_country().alias("country"), "landed_at")
    channels = channels.select(channel, F.col("id").alias("__id"), F.col("run_date").alias("__run_date"), normalized_country().alias("__country"),
                               F.col("landed_at").alias("__landed_at"))
    same_run = (F.col("channel_id") == F.col("__id")) & (F.col("run_date") == F.col("__run_date")) & (F.col("country") == F.col("__country"))
    near = F.expr(f"__landed_at BETWEEN landed_at - INTERVAL {wait} AND landed_at + INTERVAL {wait}")
    return videos.join(channels, same_run & near, "left_outer").select("video", "channel")


def start_paired_ingest_stream(spark: SparkSession, video_path: str, channel_path: str, table_path: str, checkpoint_path: str,
                               fmt: str = "parquet", lateness: str = "7 days", wait: str = "1 day", available_now: bool = True) -> StreamingQuery:
    """Ingest videos and channels that both arrive as streams, in any order.

    A video waits in the stream's state for the channel item of its run.  It is appended
    as soon as that lands, within ``wait`` before or after it, and without channel fields
    once both streams have passed that time by ``lateness``.  Items that land later than
    that behind the newest one are left out.  Each natural key is appended once.
    """
    pairs = _channel_pairs(spark, video_path, channel_path, fmt, lateness, wait)

    def append(batch: DataFrame, _batch_id: int) -> None:
        # Stored, not cached: later steps read the columns they need, in parts of a bounded size.
        with temporary_tables(spark):
            found = materialize(batch, "channel_pairs")
            append_batch(found.select("video.*"), found.where("channel IS NOT NULL").select("channel.*"), table_path)

    writer = pairs.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(append)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_channel_match_stream(spark: SparkSession, video_path: str, channel_path: str, matches_path: str, checkpoint_path: str,
                               fmt: str = "parquet", lateness: str = "1 hour", wait: str = "168 hours", available_now: bool = True) -> StreamingQuery:
    """Match every landed video item with the channel items of its run, whichever land first.

    Matches are appended as they are found; state older than ``wait`` is dropped.  Items
    must land in order, give or take ``lateness``.  :func:`read_channel_matches` picks the
    latest channel item of each video item."""
    video, channel = F.col("video"), F.col("channel")
    counts = {f"channel_{name}_count": F.when(channel.isNotNull(), count_or_zero(channel["statistics"][field]))
              for name, field in (("view", "viewCount"), ("subscriber", "subscriberCount"), ("video", "videoCount"))}
    matches = _channel_pairs(spark, video_path, channel_path, fmt, lateness, wait).select(
        video["landing_id"].alias("landing_id"), video["id"].alias("video_id"), video["snippet"]["channelId"].alias("channel_id"),
        channel["landed_at"].alias("channel_landed_at"), channel["landing_id"].alias("channel_landing_id"),
        channel["snippet"]["country"].alias("channel_country"), *[F.coalesce(c, F.lit(0).cast("bigint")).alias(name) for name, c in counts.items()])
    writer = matches.writeStream.format("parquet").option("path", matches_path).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_channel_matches(spark: SparkSession, matches_path: str) -> DataFrame:
    """Every matched video item with its channel item that landed last; without one, null
    and counts of 0."""
    matches = spark.read.parquet(matches_path)
    order = [F.col("channel_landed_at").desc_nulls_last(), F.col("channel_landing_id").desc_nulls_last()]
    return first_per_key(matches, ["landing_id"], order, tie_break=False).drop("channel_landed_at")


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed table: landing id, then the typed snapshot columns."""
    return read_stored_snapshots(spark, table_path, "landing_id bigint").select(*STREAM_TABLE_COLUMNS)


def start_timeline_stream(spark: SparkSession, landing_path: str, table_path: str,
                          checkpoint_path: str, fmt: str = "parquet", lateness: str = "7 days",
                          available_now: bool = True) -> StreamingQuery:
    """Distinct videos per run date and country, kept current as items land.

    A watermark on the landing time bounds the deduplication state:
    re-deliveries within ``lateness`` of a key's first landing are dropped;
    the per-(run date, country) counts are aggregation state in the
    checkpoint, emitted in update mode and appended with their batch id.
    """
    items = stream_video_items(spark, landing_path, fmt)
    keyed = items.select("landed_at", "run_date", normalized_country().alias("country"),
                         F.col("id").alias("video_id"))
    distinct = keyed.withWatermark("landed_at", lateness) \
                    .dropDuplicatesWithinWatermark(["run_date", "country", "video_id"])
    counts = distinct.groupBy("run_date", "country").agg(F.count(F.lit(1)).alias("videos"))

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
              .foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_timeline(spark: SparkSession, table_path: str) -> DataFrame:
    """Current timeline: the latest emitted count of every (run date, country)."""
    t = spark.read.parquet(table_path)
    latest = first_per_key(t, ["run_date", "country"], [F.col("batch_id").desc()], tie_break=False)
    return latest.select("run_date", "country", F.col("videos").cast("bigint")).orderBy("run_date", "country")
