"""Label rules on built snapshot rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartlake.plans import labels as L
from chartlake.schema import SNAPSHOT_SCHEMA


def _rows(spark, specs):
    """Snapshot rows from (video_id, country, day, views, likes, comments)."""
    data = []
    for vid, country, day, v, l, c in specs:
        row = {f.name: None for f in SNAPSHOT_SCHEMA.fields}
        row.update(video_id=vid, video_trending_country=country, video_trending_date=dt.date(2025, 1, day),
                   video_view_count=v, video_like_count=l, video_comment_count=c)
        data.append(tuple(row[f.name] for f in SNAPSHOT_SCHEMA.fields))
    return spark.createDataFrame(data, SNAPSHOT_SCHEMA)


def test_threshold_is_inclusive_and_nulls_never_trend(spark):
    df = _rows(spark, [
        ("a", "IN", 1, 100, 10, 1), ("b", "IN", 1, 300, 30, 3), ("c", "IN", 1, 200, 20, 2),
        ("d", "US", 1, 50, 5, 1), ("e", "US", 1, None, 50, 9), ("f", "US", 1, 10, 1, 0),
    ])
    got = {r.video_id: r.will_trend for r in L.will_trend_label(df).collect()}
    # IN medians 200/20/2 -> thresholds 100000, 20, 2: nothing reaches 100000 views.
    assert got["a"] == got["b"] == got["c"] == 0
    th = {r.country: r for r in L.country_thresholds(L.country_medians(df)).collect()}
    assert th["IN"].view_threshold == 100000.0
    assert th["US"].view_threshold == pytest.approx(30 / 200 * 100000)
    assert got["e"] == 0


def test_count_equal_to_threshold_trends(spark):
    df = _rows(spark, [("a", "IN", 1, 10, 4, 2), ("b", "IN", 1, 10, 4, 2), ("c", "IN", 1, 10, 2, 1)])
    th = L.country_thresholds(L.country_medians(df), base_views=10.0)
    got = {r.video_id: r.will_trend for r in L.with_labels(df, th).collect()}
    assert got == {"a": 1, "b": 1, "c": 0}


def test_missing_base_country_fails(spark):
    df = _rows(spark, [("a", "US", 1, 10, 1, 1)])
    with pytest.raises(Exception, match="base country"):
        L.country_thresholds(L.country_medians(df)).collect()


def test_write_back_takes_the_best_label_of_a_video_and_country(spark):
    df = _rows(spark, [("a", "IN", 1, 1, 1, 1), ("a", "IN", 2, 10**9, 10**6, 10**5), ("a", "US", 1, 1, 1, 1),
                       ("z", "IN", 1, 5, 5, 5), ("z", "IN", 2, 5, 5, 5)])
    got = L.with_written_back_labels(df).groupBy("video_id", "video_trending_country") \
        .agg(F.collect_set("will_trend").alias("s")).collect()
    labels = {(r.video_id, r.video_trending_country): sorted(r.s) for r in got}
    assert labels[("a", "IN")] == [1]
    assert labels[("a", "US")] == [0]
    assert L.with_written_back_labels(df).count() == 5
