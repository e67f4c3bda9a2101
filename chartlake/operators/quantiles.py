"""Exact quantiles without gathering a group into one task.

``percentile``/``median`` keep every value of a group in one aggregation
buffer, so a group holding a third of a large table would have to fit in one
task.  This operator is exact and bounded instead:

1. One aggregate (partial, map-side combined) gives each group's count and a
   quantile sketch (``percentile_approx``).  The sketch's rank error is at most
   ``n / accuracy``, so it brackets each needed order statistic in a value
   range that holds about ``8 n / accuracy`` rows.  The brackets are stored: one
   row per group and quantile, small enough for Spark to broadcast, so the raw
   values are never shuffled by group.
2. A second aggregate counts, per group and quantile, the values below the
   bracket and the frequency of each distinct value inside it.  Repeated values
   collapse map-side, so a value shared by millions of rows is one row.
3. A running sum over the bracket's distinct values finds the two order
   statistics; linear interpolation (the ``(n - 1) * p`` rule) gives the result.

If the bracket ever failed to hold the needed ranks the query raises instead of
returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import materialize


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join one row per group to ``rows``; a null key is a group of its own."""
    names = {k: f"__group_{k}" for k in keys}
    same = [F.col(k).eqNullSafe(F.col(name)) for k, name in names.items()]
    return rows.join(groups.withColumnsRenamed(names), reduce(lambda a, b: a & b, same), how).drop(*names.values())


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = 10_000) -> DataFrame:
    """Per group of ``keys`` and each ``p`` in ``probs``: the exact quantile of
    the non-null, non-NaN ``value`` (linear interpolation).

    Returns columns ``keys..., prob (double), quantile (double), n (bigint)``.
    A group whose values are all null gets a null quantile and ``n = 0``.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    rows = df.select(*keys, F.when(~F.isnan(v), v).alias("__v"))
    brackets = materialize(_brackets(rows, keys, [float(p) for p in probs], accuracy), "quantile_brackets")

    joined = join_groups(rows.where(F.col("__v").isNotNull()), brackets.select(*keys, "prob", "__lo", "__hi"), keys)
    freq = (joined.where(F.col("__v") <= F.col("__hi"))
            .groupBy(*keys, "prob", F.when(F.col("__v") >= F.col("__lo"), F.col("__v")).alias("__bv"))
            .agg(F.count(F.lit(1)).alias("__c")))
    return at_ranks(brackets, freq, keys)


def with_ranks(brackets: DataFrame) -> DataFrame:
    """Add the rank ``__h`` of each wanted quantile and the order statistics around it."""
    return (brackets.withColumn("__h", F.col("prob") * (F.col("n") - 1))
            .withColumn("__r0", F.floor("__h").cast("bigint"))
            .withColumn("__r1", F.least(F.col("__r0") + 1, F.col("n") - 1)))


def at_ranks(brackets: DataFrame, freq: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Quantiles from the counts ``__c`` of the values ``__bv`` inside each bracket; the
    rows below it are counted under a null value."""
    # Running count: the rows below the bracket (null) first, then each distinct
    # value inside it in ascending order.
    order = Window.partitionBy(*keys, "prob").orderBy(F.col("__bv").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    counted = join_groups(freq.withColumn("__cum", F.sum("__c").over(order)),
                          brackets.select(*keys, "prob", "__r0", "__r1"), [*keys, "prob"])

    def at_rank(rank: str):
        return F.min(F.when(F.col("__cum") > F.col(rank), F.col("__bv")))

    picked = counted.groupBy(*keys, "prob").agg(
        at_rank("__r0").alias("__v0"), at_rank("__r1").alias("__v1"),
        F.coalesce(F.sum(F.when(F.col("__bv").isNull(), F.col("__c"))), F.lit(0)).alias("__below"))
    # Groups without values have a bracket row only.
    found = join_groups(brackets, picked, [*keys, "prob"], "left")
    held = (F.col("__below") <= F.col("__r0")) & F.col("__v0").isNotNull() & F.col("__v1").isNotNull()
    between = F.col("__v0") + (F.col("__h") - F.col("__r0")) * (F.col("__v1") - F.col("__v0"))
    return found.select(
        *keys, "prob",
        F.when(F.col("n") == 0, F.lit(None).cast("double")).when(held, between)
         .otherwise(F.raise_error(F.lit("quantile bracket missed its rank")).cast("double")).alias("quantile"),
        "n")


def _brackets(rows: DataFrame, keys: list[str], probs: list[float], accuracy: int) -> DataFrame:
    """Value range and ranks of every wanted order statistic."""
    margin = 4.0 / accuracy
    low, high = [max(0.0, p - margin) for p in probs], [min(1.0, p + margin) for p in probs]
    sketch = rows.groupBy(*keys).agg(
        F.count("__v").alias("n"), F.min("__v").alias("__min"), F.max("__v").alias("__max"),
        F.percentile_approx("__v", low + high, accuracy).alias("__b"))
    wanted = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(i + 1).alias("i")) for i, p in enumerate(probs)])
    each = sketch.withColumn("__t", F.explode(wanted))
    # Groups of at most 4 * accuracy values take their whole range, so the
    # bracket margin is at least 16 ranks where the sketch is used.
    whole, p, i = F.col("n") <= F.lit(16.0 / margin), F.col("__t.p"), F.col("__t.i")
    return each.select(
        *keys, "n", p.alias("prob"),
        F.when(whole | (p - margin <= 0), F.col("__min")).otherwise(F.element_at("__b", i)).alias("__lo"),
        F.when(whole | (p + margin >= 1), F.col("__max")).otherwise(F.element_at("__b", i + len(probs))).alias("__hi"),
    ).transform(with_ranks)


def wide_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                   named_probs: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """:func:`exact_quantiles` pivoted to one column per name, plus ``n``."""
    q = exact_quantiles(df, keys, value, list(named_probs.values()), accuracy)
    aggs = [F.max(F.when(F.col("prob") == F.lit(p), F.col("quantile"))).alias(name)
            for name, p in named_probs.items()]
    return q.groupBy(*keys).agg(*aggs, F.max("n").alias("n"))


def long_format(df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str],
                name_col: str = "series", value_col: str = "value") -> DataFrame:
    """Unpivot ``value_cols`` into (name, value) rows, cast to double."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("n"), F.col(c).cast("double").alias("v")) for c in value_cols
    ]))
    return df.select(*id_cols, pairs.alias("__p")).select(
        *id_cols, F.col("__p.n").alias(name_col), F.col("__p.v").alias(value_col))
