"""Generic operators against brute-force numpy/pandas versions on built rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartlake.operators.dedup import first_appearance, first_per_key, unique_videos
from chartlake.operators.distributions import (box_statistics, describe, equal_width_histogram,
                                               pairwise_correlations)
from chartlake.operators.quantiles import exact_quantiles


def _skewed_rows(seed: int = 7) -> list[tuple]:
    """A hot group holding about a third of the rows, many ties, nulls and NaN."""
    rnd = random.Random(seed)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 9)}"
        r = rnd.random()
        v = None if r < 0.05 else (float("nan") if r < 0.07 else float(rnd.choice([0, 0, 0, 1, 2, rnd.randint(0, 10_000)])))
        rows.append((g, v))
    rows += [("single", 5.0), ("allnull", None), ("allnull", None), ("two", 1.0), ("two", 4.0)]
    return rows


def _numpy_quantile(values, p):
    vals = np.array([v for v in values if v is not None and not math.isnan(v)])
    if len(vals) == 0:
        return None
    return float(np.quantile(vals, p, method="linear"))


@pytest.mark.parametrize("accuracy", [200, 10_000])
def test_exact_quantiles_match_numpy(spark, accuracy):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 0.995, 1.0]
    got = exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g"):
        for p in probs:
            want = _numpy_quantile(part["v"].tolist(), p)
            have = got[(got.g == g) & (got.prob == p)]["quantile"].iloc[0]
            if want is None:
                assert have is None or (isinstance(have, float) and math.isnan(have))
            else:
                assert math.isclose(have, want, rel_tol=1e-12, abs_tol=1e-9), (g, p, have, want)


def test_histogram_last_bin_and_constant_group(spark):
    rows = [("a", float(x)) for x in range(11)] + [("c", 3.0)] * 4 + [("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    h = equal_width_histogram(df, ["g"], "x", 5, density=True).toPandas()
    a = h[h.g == "a"].sort_values("bin")
    counts, _edges = np.histogram(np.arange(11, dtype=float), bins=5)
    assert a["rows"].tolist() == counts.tolist()
    assert a["rows"].sum() == 11
    c = h[h.g == "c"].sort_values("bin")
    assert c["rows"].tolist() == [4, 0, 0, 0, 0]
    assert c["density"].isna().all()
    assert math.isclose(a["density"].iloc[0], counts[0] / (11 * 2.0))


def test_box_statistics_brute_force(spark):
    rnd = random.Random(3)
    vals = [rnd.gauss(0, 1) for _ in range(500)] + [15.0, -12.0, 30.0]
    df = spark.createDataFrame([("s", v) for v in vals], "g string, x double")
    got = box_statistics(df, ["g"], "x").toPandas().iloc[0]
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert math.isclose(got["q1"], q1) and math.isclose(got["median"], med) and math.isclose(got["q3"], q3)
    assert math.isclose(got["whisker_low"], min(inside)) and math.isclose(got["whisker_high"], max(inside))
    assert got["outliers"] == len(vals) - len(inside)


def test_describe_sample_std(spark):
    df = spark.createDataFrame([("f", 1.0), ("f", 2.0), ("f", 4.0), ("g", 7.0)], "k string, x double")
    got = describe(df, ["k"], "x").toPandas().set_index("k")
    assert math.isclose(got.loc["f", "std"], float(np.std([1, 2, 4], ddof=1)))
    assert pd.isna(got.loc["g", "std"])
    assert got.loc["f", "q50"] == 2.0


def test_correlations_pairwise_complete_and_constant(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(200):
        x = rnd.random()
        y = 2 * x + rnd.random() * 0.1 if i % 10 else None
        rows.append((x, y, 1.0))
    df = spark.createDataFrame(rows, "x double, y double, c double")
    got = pairwise_correlations(df, ["x", "y", "c"]).toPandas()
    r = {(a, b): v for a, b, v in got.itertuples(index=False)}
    pdf = pd.DataFrame(rows, columns=["x", "y", "c"])
    assert math.isclose(r[("x", "y")], pdf["x"].corr(pdf["y"]), rel_tol=1e-9)
    assert r[("x", "y")] == r[("y", "x")]
    assert r[("x", "x")] == 1.0
    assert pd.isna(r[("c", "c")]) and pd.isna(r[("x", "c")])
    assert len(got) == 9


def _snap_rows():
    """Built snapshot-like rows: ties on date, copies, null counts."""
    base = dict(video_trending_date="2025-01-02", video_view_count=10, video_like_count=1,
                video_comment_count=1, channel_title="t")
    rows = [
        dict(base, video_id="v1", video_trending_country="US"),
        dict(base, video_id="v1", video_trending_country="AU"),
        dict(base, video_id="v1", video_trending_country="AU"),
        dict(base, video_id="v2", video_trending_country="GB", video_view_count=None),
        dict(base, video_id="v2", video_trending_country="GB", video_view_count=5),
        dict(base, video_id="v3", video_trending_country="IN", video_trending_date="2025-01-01"),
        dict(base, video_id="v3", video_trending_country="CA", video_trending_date="2025-01-05"),
    ]
    return pd.DataFrame(rows)


def test_first_appearance_and_unique_videos(spark):
    df = spark.createDataFrame(_snap_rows()).withColumn("video_trending_date", F.to_date("video_trending_date"))
    fa = {r["video_id"]: r for r in first_appearance(df).collect()}
    assert fa["v1"]["video_trending_country"] == "AU"
    assert fa["v2"]["video_view_count"] == 5
    assert fa["v3"]["video_trending_country"] == "IN"
    uv = {r["video_id"]: r for r in unique_videos(df).collect()}
    assert uv["v3"]["video_trending_country"] == "CA"
    assert first_appearance(df).count() == 3


def test_first_per_key_ignores_partitioning(spark):
    rnd = random.Random(5)
    rows = [(f"k{rnd.randint(0, 30)}", rnd.randint(0, 3), rnd.choice(["a", "b", None])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, o int, s string")
    a = first_per_key(df.repartition(1), ["k"], [F.col("o").desc()]).orderBy("k").collect()
    b = first_per_key(df.repartition(7), ["k"], [F.col("o").desc()]).orderBy("k").collect()
    assert a == b


def test_dedup_trims_each_key_before_the_shuffle(spark):
    """A hot key must not ship all of its rows: the plan limits each key to
    one row per map task (partial WindowGroupLimit) before the exchange."""
    rows = [("hot", i, "x") for i in range(3000)] + [(f"k{i}", i, "y") for i in range(100)]
    df = spark.createDataFrame(rows, "k string, o int, s string").repartition(6)
    out = first_per_key(df, ["k"], [F.col("o").desc()])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert out.count() == 101
    assert out.where("k = 'hot'").first()["o"] == 2999
