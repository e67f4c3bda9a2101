"""Summaries kept between runs: thresholds of every day, and channels under any filter.

The rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from pyspark.sql import functions as F

from chartlake import jobs
from chartlake.plans import history_sql
from chartlake.plans.retention import add_channel_summaries, channel_retention, distinct_channels
from chartlake.plans.threshold_history import read_threshold_history, update_threshold_history

from compare import assert_same

DAY = dt.date(2025, 3, 1)
SCHEMA = "video_trending_country string, video_trending_date date, video_view_count bigint, video_like_count bigint, video_comment_count bigint"


def chart_rows(days: int, per_day: int, seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)
    return [(country, DAY + dt.timedelta(days=d), draw.choice([None, 5, draw.randrange(10**6)]), draw.randrange(50), None if country == "US" else 7)
            for d in range(days) for country in ("IN", "US") if (country, d % 4) != ("IN", 3) for _ in range(per_day)]


def expected(rows: list[tuple], days: int) -> dict:
    out = {}
    for country, day in {r[:2] for r in rows}:
        inside = [r for r in rows if day - dt.timedelta(days=days) < r[1] <= day]
        middle = lambda c, i: median(v) if (v := [r[i] for r in inside if r[0] == c and r[i] is not None]) else None
        views, base = middle(country, 2), middle("IN", 2)
        out[country, day] = (sum(r[0] == country for r in inside), views / base * 100000 if views is not None and base else None, middle(country, 3), middle(country, 4))
    return out


def found(spark, path) -> dict:
    return {(r[0], r[1]): tuple(r[2:]) for r in read_threshold_history(spark, path).collect()}


def test_new_days_need_one_window_of_rows(spark, tmp_path):
    rows, path = chart_rows(9, 300), str(tmp_path / "state")
    frame = lambda chosen: spark.createDataFrame(chosen, SCHEMA)
    early = [r for r in rows if r[1] < DAY + dt.timedelta(days=6)]
    update_threshold_history(spark, frame(early), path, days=5)
    assert found(spark, path) == expected(early, 5)
    # Rows older than the windows of the new days are missing here, and nobody reads them.
    update_threshold_history(spark, frame([r for r in rows if r[1] >= DAY + dt.timedelta(days=2)]), path, days=5)
    assert found(spark, path) == expected(rows, 5)
    update_threshold_history(spark, frame(rows), path, days=5)
    assert found(spark, path) == expected(rows, 5)


def test_late_rows_renew_their_days(spark, tmp_path):
    rows, path = chart_rows(6, 20), str(tmp_path / "state")
    update_threshold_history(spark, spark.createDataFrame(rows, SCHEMA), path, days=3)
    rows += [("ZA", DAY + dt.timedelta(days=3), 1, None, 3), ("IN", DAY + dt.timedelta(days=3), 9, 9, 9)]
    update_threshold_history(spark, spark.createDataFrame(rows, SCHEMA), path, days=3, from_day=DAY + dt.timedelta(days=3))
    assert found(spark, path) == expected(rows, 3)


def test_brackets_of_large_windows(spark, tmp_path):
    """Windows of thousands of values, whose medians the sketches only bracket."""
    rows, path = chart_rows(3, 6000, seed=2), str(tmp_path / "state")
    update_threshold_history(spark, spark.createDataFrame(rows, SCHEMA), path, days=2)
    assert found(spark, path) == expected(rows, 2)


def test_no_rows(spark, tmp_path):
    update_threshold_history(spark, spark.createDataFrame([], SCHEMA), str(tmp_path / "state"))
    assert found(spark, str(tmp_path / "state")) == {}


def test_stored_tables(spark, base, duck):
    assert_same(jobs.threshold_history(spark, base), duck.sql(history_sql.THRESHOLD_HISTORY_SQL).df())
    assert_same(jobs.channel_retention(spark, base), duck.sql(history_sql.CHANNEL_RETENTION_SQL).df())


def test_channels_from_summaries_alone(spark, tmp_path):
    path = str(tmp_path / "summaries")
    n = 60000
    rows = spark.range(n).select(F.concat(F.lit("UC"), F.col("id")).alias("channel_id"), F.when(F.col("id") % 2 == 0, "IN").otherwise("US").alias("video_trending_country"),
                                 F.when(F.col("id") % 3 > 0, "10").alias("video_category_id"), F.lit(DAY).alias("video_trending_date"))
    april = rows.where(F.substring("channel_id", 3, 9).cast("int") < n // 2).withColumn("video_trending_date", F.lit(dt.date(2025, 4, 30)))
    for part in (rows, april, april.limit(100)):
        add_channel_summaries(part, path)
    report = {(r.month.month, r.country, r.category): (r.channels, r.returning_channels) for r in channel_retention(spark, path).collect()}
    assert set(report) == {(m, c, g) for m in (3, 4) for c in ("IN", "US", "All") for g in ("10", "All")}
    near = lambda value, exact, whole: abs(value - exact) <= 0.05 * whole
    assert near(report[3, "All", "All"][0], n, n) and report[3, "All", "All"][1] == 0
    assert near(report[4, "All", "All"][0], n // 2, n // 2) and near(report[4, "All", "All"][1], n // 2, n)
    assert report[4, "IN", "10"][0] == 10000
    summaries = spark.read.parquet(path)
    assert near(distinct_channels(summaries), n, n) and distinct_channels(summaries, [dt.date(2025, 4, 1)], ["US"], ["10"]) == 10000
    assert distinct_channels(summaries, countries=["XX"]) == 0
