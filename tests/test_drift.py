"""Distances between distributions and the drift report, against plain Python."""

from __future__ import annotations

import bisect
import math
import random
from collections import Counter

import pytest

from chartlake import jobs
from chartlake.plans.drift import serving_drift
from chartlake.sources.tables import read_scoring_requests, read_snapshots


def cumulative_gap(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect.bisect_right(a, x) / len(a) - bisect.bisect_right(b, x) / len(b)) for x in [*a, *b]) if a and b else None


def variation(a, b):
    one, two = Counter(a), Counter(b)
    return sum(abs(one[x] / len(a) - two[x] / len(b)) for x in one | two) / 2 if a and b else None


def test_report_over_stored_tables(spark, base, duck):
    report = {r["input"]: tuple(r)[1:] for r in jobs.serving_drift(spark, base).collect()}
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["video_view_count", "video_like_count", "video_comment_count", "channel_subscriber_count",
                                                       "channel_view_count", "channel_video_count", "video_duration", "video_category_id"])
    videos = duck.execute(f"""SELECT * FROM trending_snapshots WHERE video_trending_country != 'SG' QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY video_trending_date NULLS LAST, video_trending_country NULLS LAST, {order}) = 1""").fetchall()
    names = [c[0] for c in duck.description]
    requests = duck.execute("SELECT * FROM scoring_requests").fetchall()
    asked = [c[0] for c in duck.description]
    number = lambda x: x if x is not None and math.isfinite(x) and x >= 0 else None
    text = lambda x: (x or "").strip(" ").upper() or None
    for name, one, two, clean, plain in [
            ("duration", "video_duration", "video_duration_sec", number, cumulative_gap), ("subscribers", *["channel_subscriber_count"] * 2, number, cumulative_gap),
            ("channel_views", *["channel_view_count"] * 2, number, cumulative_gap), ("channel_videos", *["channel_video_count"] * 2, number, cumulative_gap),
            ("category", *["video_category_id"] * 2, text, variation), ("country", "video_trending_country", "country", text, variation)]:
        sides = [[clean(row[names.index(one)]) for row in videos], [clean(row[asked.index(two)]) for row in requests]]
        missing = [sum(x is None for x in side) / len(side) for side in sides]
        assert report.pop(name) == pytest.approx((*missing, plain(*[[x for x in side if x is not None] for side in sides])))
    assert not report


def test_nothing_submitted(spark, base):
    report = serving_drift(read_snapshots(spark, base), read_scoring_requests(spark, base).limit(0)).collect()
    assert len(report) == 6 and all(r["distance"] is None and r["serving_missing"] is None and r["training_missing"] is not None for r in report)
