"""Jobs that persist results write partitioned tables and read them back."""

from __future__ import annotations

from chartlake import jobs


def _partition_dirs(df, column):
    files = df.inputFiles()
    assert files
    return {f.split(f"{column}=")[1].split("/")[0] for f in files if f"{column}=" in f}


def test_label_writeback_is_partitioned_by_country(spark, base):
    df = jobs.label_writeback(spark, base)
    countries = {r[0] for r in df.select("video_trending_country").distinct().collect()}
    assert _partition_dirs(df, "video_trending_country") == countries
    assert "will_trend" in df.columns


def test_payload_ingest_appends_into_country_partitions(spark, base):
    df = jobs.payload_ingest(spark, base)
    assert _partition_dirs(df, "video_trending_country")


def test_upsert_table_is_partitioned_by_country_and_month(spark, base):
    df = jobs.snapshot_upsert(spark, base)
    files = df.inputFiles()
    assert all("video_trending_country=" in f and "trending_month=" in f for f in files)


def test_feature_frame_is_written(spark, base):
    df = jobs.feature_frame(spark, base)
    assert df.inputFiles() and df.count() > 0
