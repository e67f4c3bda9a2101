"""CSV exports read back unchanged.  The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from chartlake import jobs
from chartlake.schema import COUNTRY_NAMES, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from chartlake.sources.csv_exports import NA_TOKENS
from chartlake.sources.csv_writer import read_country_exports, write_country_exports
from chartlake.sources.tables import read_snapshots

TEXTS = ['a "quoted" word', '"', '""', "back\\slash\\", '\\"', "two\nlines", "dos\r\nlines", "old\rmac", " edges \t", "\n", "a,b", "#x", "'", "नमस्ते 🎉", ",", " ", "na", "\\N"]


def row(country: str, **values) -> tuple:
    return tuple({"video_trending_country": country, **values}.get(c) for c in SNAPSHOT_COLUMNS)


def rows_of(df) -> Counter:
    return Counter(tuple(r[c] for c in SNAPSHOT_COLUMNS) for r in df.collect())


def test_odd_texts_come_back(spark, tmp_path):
    at = dt.datetime(2025, 1, 2, 3, 4, 5, 678)
    rows = [row("GB", video_id=f"v{i}", video_title=t, channel_localized_description=t, video_published_at=at, video_trending_date=at.date(),
                video_duration=2**62 + 1, video_licensed_content=i % 2 == 0) for i, t in enumerate(TEXTS)]
    rows += [row("IN"), row("IN")]
    missing = [row("IN", video_id="m", video_title=t) for t in ["", None, *NA_TOKENS]]
    frame = spark.createDataFrame([*rows, *missing, row("in"), row("XX"), row(None)], SNAPSHOT_SCHEMA)
    want = Counter(rows) + Counter({row("IN", video_id="m"): len(missing)})
    path = str(tmp_path)
    for _ in range(2):
        folder = write_country_exports(frame, path)
        found = read_country_exports(spark, path)
        assert rows_of(found) == want
        assert {tuple(r) for r in found.select("file_name", "video_trending_country").distinct().collect()} == {("United Kingdom_trending.csv", "GB"), ("India_trending.csv", "IN")}
    for name in COUNTRY_NAMES.values():
        lines = spark.read.text(f"{folder}/file_name={name}_trending.csv").where(F.col("value") == ",".join(SNAPSHOT_COLUMNS)).count()
        assert lines >= 1, name
    write_country_exports(frame.limit(0), path)
    assert read_country_exports(spark, path).count() == 0


def test_stored_table_comes_back(spark, base):
    lost = lambda c: F.when(~F.col(c).isin("", *NA_TOKENS), F.col(c)) if dict(table.dtypes)[c] == "string" else F.col(c)
    table = read_snapshots(spark, base)
    assert rows_of(jobs.dashboard_export(spark, base)) == rows_of(table.select(*[lost(c).alias(c) for c in SNAPSHOT_COLUMNS]))
