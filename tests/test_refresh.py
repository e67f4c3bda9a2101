"""The daily run and the repaired parts of ingest, on made-up landed items."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from chartlake import jobs
from chartlake.plans.refresh import daily_refresh
from chartlake.schema import CHANNEL_ITEM_SCHEMA, NATURAL_KEY, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, VIDEO_ITEM_SCHEMA
from chartlake.sources.tables import read_snapshots
from test_ingest import T0, _channel, _video

HOUR = dt.timedelta(hours=1)


def history(spark, *rows):
    """Snapshot rows of (video, country, day, views, likes, comments)."""
    names = [*NATURAL_KEY, "video_view_count", "video_like_count", "video_comment_count"]
    return spark.createDataFrame([[dict(zip(names, row)).get(c) for c in SNAPSHOT_COLUMNS] for row in rows], SNAPSHOT_SCHEMA)


@pytest.fixture
def landed(spark):
    videos = spark.createDataFrame([
        _video(1, "new", stats=("500", "9", "9")), _video(2, "new", stats=("900", "9", "9"), landed=T0 + HOUR), _video(3, "old"),
        _video(4, "bad", stats=None), _video(5, "bad", stats=(None, "1", "1")), _video(6, "far", country=" in "), _video(7, "lost", country="FR"),
    ], VIDEO_ITEM_SCHEMA)
    return videos, spark.createDataFrame([_channel(10)], CHANNEL_ITEM_SCHEMA)


def test_daily_run_over_stored_tables(spark, base, tmp_path):
    table = str(tmp_path / "table")
    report = jobs.daily_refresh(spark, base, table).toPandas()
    assert (report["items"] == report["invalid"] + report["added"] + report["skipped"]).all()
    assert report["table_rows"].sum() == read_snapshots(spark, base).count() + report["added"].sum()
    assert (report["added"] > 0).any() and 0 < report["trending_rows"].sum() < report["table_rows"].sum()
    labelled = jobs.label_writeback(spark, base).where("will_trend = 1").count()
    assert labelled > 0


def test_jobs_keep_an_existing_table(spark, base, tmp_path):
    for job, name in ((jobs.payload_ingest, "appended"), (jobs.snapshot_upsert, "merged")):
        path = str(tmp_path / name)
        first = job(spark, base, path).count()
        assert first == job(spark, base, path).count() == spark.read.parquet(path).count()
