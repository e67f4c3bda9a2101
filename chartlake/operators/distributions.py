"""Histograms, box statistics, summaries and correlations over long-format data.

Inputs are long frames ``(group..., value)`` built once with
:func:`chartlake.operators.quantiles.long_format`, so all series of a report
come from one scan.  Per-group statistics are stored before they are joined back:
Spark then knows how small they are and broadcasts them, so raw values are never
shuffled by group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.quantiles import join_groups, wide_quantiles
from chartlake.session import materialize


def _finite(value: str):
    v = F.col(value).cast("double")
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def equal_width_histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int,
                          count_name: str = "rows", density: bool = False) -> DataFrame:
    """Equal-width bins from each group's min to max, zero counts included.

    bin = floor((x - min) / width), the maximum in the last bin, everything in
    bin 0 when min = max.  With ``density`` adds rows / (n * width), null for
    width 0.
    """
    global_bins = not keys
    if global_bins:
        # One global group under a constant key: the join stays an equi-join
        # against the single statistics row, and an empty input still gets
        # its bins (null edges, zero counts).
        df, keys = df.withColumn("__all", F.lit(0)), ["__all"]
    keys = list(keys)
    data = df.select(*keys, F.col(value).cast("double").alias("__x")).where(_finite("__x"))
    stat_cols = [F.min("__x").alias("__min"), F.max("__x").alias("__max"), F.count(F.lit(1)).alias("__n")]
    if global_bins:
        stats = data.agg(*stat_cols).withColumn("__all", F.lit(0))
    else:
        stats = data.groupBy(*keys).agg(*stat_cols)
    stats = materialize(stats.withColumn("__w", (F.col("__max") - F.col("__min")) / F.lit(float(bins))), "histogram_ranges")
    bin_expr = F.when(F.col("__w") == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("__x") - F.col("__min")) / F.col("__w")), F.lit(bins - 1))
    ).cast("int")
    counts = (join_groups(data, stats.select(*keys, "__min", "__w"), keys)
              .groupBy(*keys, bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("__c")))
    grid = stats.select(*keys, "__min", "__max", "__w", "__n",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = join_groups(grid, counts, [*keys, "bin"], "left")
    start = F.col("__min") + F.col("bin") * F.col("__w")
    end = F.when(F.col("bin") == bins - 1, F.col("__max")).otherwise(
        F.col("__min") + (F.col("bin") + 1) * F.col("__w"))
    cols = [*keys, F.col("bin").cast("int").alias("bin"), start.alias("bin_start"),
            end.alias("bin_end"), F.coalesce(F.col("__c"), F.lit(0)).cast("bigint").alias(count_name)]
    if density:
        cols.append(F.when(F.col("__w") > 0, F.coalesce(F.col("__c"), F.lit(0))
                           / (F.col("__n") * F.col("__w"))).alias("density"))
    out = out.select(*cols)
    return out.drop("__all") if global_bins else out


def box_statistics(df: DataFrame, keys: Sequence[str], value: str,
                   accuracy: int = 10_000) -> DataFrame:
    """q1, median, q3 (linear), whiskers = furthest values within 1.5 IQR of
    the quartiles, and the count of values outside them."""
    keys = list(keys)
    data = df.select(*keys, F.col(value).cast("double").alias("__x")).where(_finite("__x"))
    q = wide_quantiles(data, keys, "__x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy)
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    q = materialize(q.withColumns({"__lo": F.col("q1") - reach, "__hi": F.col("q3") + reach}), "box_quartiles")
    inside = (F.col("__x") >= F.col("__lo")) & (F.col("__x") <= F.col("__hi"))
    agg = (join_groups(data, q.select(*keys, "__lo", "__hi"), keys)
           .groupBy(*keys).agg(
               F.min(F.when(inside, F.col("__x"))).alias("whisker_low"),
               F.max(F.when(inside, F.col("__x"))).alias("whisker_high"),
               F.sum(F.when(inside, 0).otherwise(1)).cast("bigint").alias("outliers")))
    return join_groups(q, agg, keys).select(
        *keys, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def describe(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std (null below 2 values), min, quartiles, max."""
    keys = list(keys)
    data = df.select(*keys, F.col(value).cast("double").alias("__x")).where(
        F.col("__x").isNotNull() & ~F.isnan("__x"))
    basic = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"), F.avg("__x").alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp("__x")).alias("std"),
        F.min("__x").alias("min"), F.max("__x").alias("max"))
    q = wide_quantiles(data, keys, "__x", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, accuracy)
    return join_groups(basic, q.drop("n"), keys, "left").select(
        *keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are finite.

    Each row is unpivoted into one (pair, x, y) row per unordered pair, with
    x and y masked to null unless both are finite; one grouped aggregate
    (map-side combined into one group per pair) gives the population
    covariance and standard deviations.  r = cov / (sx * sy), null when a
    variable is constant over the pair's rows; the diagonal is 1 unless
    constant.
    """
    cols = list(columns)
    clean = df.select(*[F.when(_finite(c), F.col(c).cast("double")).alias(c) for c in cols])
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                                  F.when(both, F.col(x)).alias("vx"), F.when(both, F.col(y)).alias("vy")))
    long = clean.select(F.explode(F.array(*pairs)).alias("__p")).select("__p.*")
    stats = long.groupBy("x", "y").agg(F.covar_pop("vx", "vy").alias("__c"),
                                       F.stddev_pop("vx").alias("__sx"), F.stddev_pop("vy").alias("__sy"))
    valid = (F.col("__sx") > 0) & (F.col("__sy") > 0)
    r = F.when(valid, F.when(F.col("x") == F.col("y"), F.lit(1.0))
               .otherwise(F.col("__c") / (F.col("__sx") * F.col("__sy"))))
    forward = F.struct(F.col("x").alias("x"), F.col("y").alias("y"), r.alias("r"))
    backward = F.struct(F.col("y").alias("x"), F.col("x").alias("y"), r.alias("r"))
    both_ways = F.when(F.col("x") == F.col("y"), F.array(forward)).otherwise(F.array(forward, backward))
    return stats.select(F.explode(both_ways).alias("__o")).select("__o.x", "__o.y", "__o.r")
