"""Approximate queries stay within their promised error bounds."""

from __future__ import annotations

import numpy as np

from chartlake import jobs
from chartlake.plans.dashboard_sql import APPROX_UNIQUE_CHANNELS_EXACT_SQL


def test_approx_unique_channels_within_five_percent(spark, base, duck):
    got = jobs.approx_unique_channels(spark, base).toPandas()
    want = duck.sql(APPROX_UNIQUE_CHANNELS_EXACT_SQL).df()
    got["video_trending_date"] = got["video_trending_date"].astype("datetime64[us]")
    want["video_trending_date"] = want["video_trending_date"].astype("datetime64[us]")
    m = want.merge(got, on=["video_trending_country", "video_trending_date"], suffixes=("_w", "_g"))
    assert len(m) == len(want) == len(got)
    assert ((m.channels_g - m.channels_w).abs() <= 0.05 * m.channels_w).all()


def test_approx_medians_within_rank_error(spark, base, duck):
    got = jobs.approx_country_medians(spark, base).toPandas().set_index("country")
    data = duck.sql("SELECT video_trending_country c, video_view_count v, video_like_count l, "
                    "video_comment_count k FROM trending_snapshots").df()
    for country, part in data.groupby("c"):
        for col, name in [("v", "median_views"), ("l", "median_likes"), ("k", "median_comments")]:
            vals = np.sort(part[col].dropna().to_numpy(dtype=float))
            n = len(vals)
            x = got.loc[country, name]
            lo, hi = np.searchsorted(vals, x, "left"), np.searchsorted(vals, x, "right")
            target = (n - 1) / 2
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n, (country, col)
