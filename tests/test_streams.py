"""Streams of videos and channels that land in any order, on made-up items."""

from __future__ import annotations

import datetime as dt
import os

from chartlake.schema import CHANNEL_ITEM_SCHEMA, VIDEO_ITEM_SCHEMA
from chartlake.session import local_path
from chartlake.streaming import ingest
from chartlake.streaming.ingest import read_channel_matches, read_stream_table, start_channel_match_stream, start_paired_ingest_stream
from test_ingest import T0, _channel, _video

HOUR = dt.timedelta(hours=1)


def test_channel_that_lands_after_its_video(spark, tmp_path):
    videos, channels, table, state = (str(tmp_path / name) for name in ("videos", "channels", "table", "state"))

    def land(new_videos, new_channels):
        spark.createDataFrame(new_videos, VIDEO_ITEM_SCHEMA).write.mode("append").parquet(videos)
        spark.createDataFrame(new_channels, CHANNEL_ITEM_SCHEMA).write.mode("append").parquet(channels)
        start_paired_ingest_stream(spark, videos, channels, table, state, lateness="2 hours", wait="3 hours").awaitTermination()
        return {r["video_id"]: (r["landing_id"], r["channel_title"], r["channel_view_count"]) for r in read_stream_table(spark, table).collect()}

    assert land([_video(1, "early"), _video(2, "alone", channel="UCgone")], []) == {}
    found = {"early": (1, "chan", 100)}
    assert land([], [_channel(10, landed=T0 + 2 * HOUR)]) == found
    # The same key again, a repeated channel item, and a time at which nobody waits for the lost channel.
    late = T0 + 20 * HOUR
    assert land([_video(3, "early", landed=T0 + 2 * HOUR), _video(4, "new", landed=late)], [_channel(11, landed=late), _channel(12, landed=late)]) == {
        **found, "new": (4, "chan", 100), "alone": (2, None, 0)}


def test_batches_of_pairs_are_stored(spark, tmp_path, monkeypatch):
    """What a later step reads of a batch is cut by size, not by the number of state partitions."""
    videos, channels, table, state = (str(tmp_path / name) for name in ("videos", "channels", "table", "state"))
    files, append = [], ingest.append_batch

    def counted(batch, *rest):
        files.append(batch.inputFiles())
        append(batch, *rest)

    monkeypatch.setattr(ingest, "append_batch", counted)
    spark.createDataFrame([_video(1, "one")], VIDEO_ITEM_SCHEMA).write.parquet(videos)
    spark.createDataFrame([_channel(10)], CHANNEL_ITEM_SCHEMA).write.parquet(channels)
    start_paired_ingest_stream(spark, videos, channels, table, state).awaitTermination()
    assert files and all(files) and read_stream_table(spark, table).count() == 1
    assert not any(os.path.exists(local_path(path)) for found in files for path in found)


def test_latest_channel_item_of_every_video(spark, tmp_path):
    videos, channels, matches, state = (str(tmp_path / name) for name in ("videos", "channels", "matches", "state"))
    steps = [([_video(1, "early"), _video(2, "alone", channel="UCgone"), _video(3, "early")], []),
             ([], [_channel(10, landed=T0 + 2 * HOUR), _channel(11, landed=T0 + 2 * HOUR, stats=("7", None, "x", None)), _channel(12, cid="UC2")]),
             ([_video(4, "late", landed=T0 + 200 * HOUR)], [_channel(13, landed=T0 + 199 * HOUR)]),
             ([_video(5, "end", channel="UC3", landed=T0 + 900 * HOUR)], [_channel(14, landed=T0 + 900 * HOUR)])]
    for new_videos, new_channels in steps:
        spark.createDataFrame(new_videos, VIDEO_ITEM_SCHEMA).write.mode("append").parquet(videos)
        spark.createDataFrame(new_channels, CHANNEL_ITEM_SCHEMA).write.mode("append").parquet(channels)
        start_channel_match_stream(spark, videos, channels, matches, state).awaitTermination()
    rows = {r[0]: tuple(r)[1:] for r in read_channel_matches(spark, matches).collect()}
    assert rows == {1: ("early", "UC1", 11, "US", 7, 0, 0), 3: ("early", "UC1", 11, "US", 7, 0, 0), 2: ("alone", "UCgone", None, None, 0, 0, 0),
                    4: ("late", "UC1", 13, "US", 100, 50, 5)}
