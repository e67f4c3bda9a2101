"""Trend thresholds of every day, from the chart rows of the weeks before it.

Two tables below one folder keep the state between runs: ``summaries`` holds a
row count and three mergeable quantile sketches per country and day, ``thresholds``
the finished days.  A run with new days sketches only their rows.  The merged
sketches of a window bracket its medians; one pass over the window's rows then finds
their exact values, so no run reads further back than one window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.quantiles import at_ranks, long_format, with_ranks
from chartlake.schema import BASE_COUNTRY, BASE_VIEWS
from chartlake.session import folder_exists, materialize, temporary_tables

_COUNTS = {"video_view_count": "views", "video_like_count": "likes", "video_comment_count": "comments"}

#: Size of the sketches; their rank error is below half a percent.
SKETCH_SIZE = 1000

#: Share of the ranks on each side of a median that its bracket spans, four times the error.
MARGIN = 0.02

_THRESHOLDS = "country string, day date, rows bigint, view_threshold double, like_threshold double, comment_threshold double, run bigint"


def _later_days(day: str, days: int):
    """The days whose window holds ``day``."""
    return F.explode(F.sequence(F.col(day), F.date_add(F.col(day), days - 1)))


def _latest(table: DataFrame) -> DataFrame:
    """The row of the latest run for each country and day."""
    values = F.struct(*[c for c in table.columns if c not in ("country", "day")])
    return table.groupBy("country", "day").agg(F.max_by(values, "run").alias("row")).select("country", "day", "row.*")


def _window_brackets(summaries: DataFrame, wanted: DataFrame, days: int) -> DataFrame:
    """Row count and median bracket of every country and series in the window of each wanted day."""
    merged = summaries.select("*", _later_days("day", days).alias("until")).join(wanted, "until", "left_semi").groupBy("country", "until").agg(
        F.sum("rows").alias("rows"), *[F.sum(f"n_{c}").alias(f"n_{c}") for c in _COUNTS.values()],
        *[F.kll_merge_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in _COUNTS.values()])
    ranks = F.array(*[F.lit(p) for p in (0.0, 0.5 - MARGIN, 0.5 + MARGIN, 1.0)])
    series = F.explode(F.array(*[F.struct(F.lit(c).alias("series"), F.col(f"n_{c}").alias("n"),
                                          F.when(F.col(f"n_{c}") > 0, F.kll_sketch_get_quantile_double(c, ranks)).alias("q")) for c in _COUNTS.values()]))
    small = F.col("s.n") <= F.lit(16 / MARGIN)
    return merged.select("country", "until", "rows", series.alias("s")).select(
        "country", "until", "rows", "s.series", "s.n", F.lit(0.5).alias("prob"),
        F.when(small, F.col("s.q")[0]).otherwise(F.col("s.q")[1]).alias("__lo"),
        F.when(small, F.col("s.q")[3]).otherwise(F.col("s.q")[2]).alias("__hi")).transform(with_ranks)


def _window_medians(rows: DataFrame, brackets: DataFrame, days: int) -> DataFrame:
    """Exact medians of the windows.

    Each row is counted once for its own day: under its value if that lies in the bracket of
    any window that holds the day, else together with the other values between the same
    brackets.  Only these counts are then dealt out to the windows."""
    key = ["country", "day", "series"]
    covering = materialize(brackets.where("n > 0").select("country", "series", F.explode(F.sequence(F.date_sub("until", days - 1), "until")).alias("day"), "__lo", "__hi")
                           .groupBy(*key).agg(F.collect_list(F.struct(F.col("__lo").alias("lo"), F.col("__hi").alias("hi"))).alias("near")), "day_brackets")
    values = long_format(rows, ["country", "day"], list(_COUNTS.values())).where("value IS NOT NULL").join(covering, key)
    value = F.col("value")
    inside = F.when(F.exists("near", lambda b: (value >= b["lo"]) & (value <= b["hi"])), value)
    counts = materialize(values.groupBy(*key, inside.alias("inside"), F.size(F.filter("near", lambda b: b["lo"] > value)).alias("gap"))
                         .agg(F.min("value").alias("value"), F.count(F.lit(1)).alias("c")), "day_values")
    windows = ["country", "until", "series"]
    freq = (counts.select("*", _later_days("day", days).alias("until")).join(brackets.select(*windows, "__lo", "__hi"), windows).where("value <= __hi")
            .groupBy(*windows, F.lit(0.5).alias("prob"), F.when(value >= F.col("__lo"), value).alias("__bv")).agg(F.sum("c").alias("__c")))
    return at_ranks(brackets, freq, windows)


def update_threshold_history(spark: SparkSession, snapshots: DataFrame, path: str, days: int = 28, from_day: dt.date | None = None) -> None:
    """Add the thresholds of all days after the last finished one to the state at ``path``.

    ``from_day`` also renews the days from there on, for rows that came late.  Rows without
    a country or day are left out."""
    summaries, thresholds = f"{path}/summaries", f"{path}/thresholds"
    rows = snapshots.select(F.col("video_trending_country").alias("country"), F.col("video_trending_date").alias("day"),
                            *[F.col(c).cast("double").alias(name) for c, name in _COUNTS.items()]).where("country IS NOT NULL AND day IS NOT NULL")
    last, run = spark.read.schema(_THRESHOLDS).parquet(thresholds).agg(F.max("day"), F.max("run")).first() if folder_exists(spark, thresholds) else (None, None)
    start = from_day or (last + dt.timedelta(days=1) if last else None)
    new = rows if start is None else rows.where(F.col("day") >= F.lit(start))
    number = F.lit((run or 0) + 1).cast("bigint").alias("run")
    with temporary_tables(spark):
        new.groupBy("country", "day").agg(
            F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n_{c}") for c in _COUNTS.values()],
            *[F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(c) for c in _COUNTS.values()], number).write.mode("append").parquet(summaries)
        known = spark.read.parquet(summaries)
        if start is not None:
            first = F.lit(start - dt.timedelta(days=days - 1))
            known, rows = known.where(F.col("day") >= first), rows.where(F.col("day") >= first)
        known = materialize(_latest(known), "day_summaries")
        found = known if start is None else known.where(F.col("day") >= F.lit(start))
        brackets = materialize(_window_brackets(known, found.select(F.col("day").alias("until")).distinct(), days), "window_brackets")
        medians = _window_medians(rows, brackets, days).groupBy("country", "until").agg(
            *[F.max(F.when(F.col("series") == c, F.col("quantile"))).alias(c) for c in _COUNTS.values()])
        medians = materialize(medians.join(brackets.select("country", "until", "rows").distinct(), ["country", "until"]), "window_medians")
        base = medians.where(F.col("country") == BASE_COUNTRY).select("until", F.nullif("views", F.lit(0.0)).alias("base"))
        (medians.join(base, "until", "left").join(found.select("country", F.col("day").alias("until")), ["country", "until"], "left_semi")
         .select("country", F.col("until").alias("day"), "rows", (F.col("views") / F.col("base") * F.lit(BASE_VIEWS)).alias("view_threshold"),
                 F.col("likes").alias("like_threshold"), F.col("comments").alias("comment_threshold"), number)
         .write.mode("append").parquet(thresholds))


def read_threshold_history(spark: SparkSession, path: str) -> DataFrame:
    """Rows in the window and thresholds per country and day.

    ``view_threshold`` is null where the country or the base country has no median, or
    the latter is 0."""
    return _latest(spark.read.schema(_THRESHOLDS).parquet(f"{path}/thresholds")).drop("run").orderBy("country", "day")
