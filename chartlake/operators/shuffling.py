"""Random permutations of columns, without gathering a column in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import materialize


def numbered(rows: DataFrame, series: str, order: Sequence[str]) -> DataFrame:
    """Add ``position``, from 1 within each ``series``, in order of the named columns.

    Rows are dealt out in sorted ranges and counted inside each one; the counts of the
    ranges before it (one row for each range) are added."""
    ranged = materialize(rows.repartitionByRange(series, *order).withColumn("range", F.spark_partition_id()), "sorted_ranges")
    before = Window.partitionBy(series).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(series, "range").agg(F.count(F.lit(1)).alias("rows")).select(series, "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(series, "range").orderBy(*order)
    return (ranged.withColumn("position", F.row_number().over(inside)).join(starts, [series, "range"])
            .withColumn("position", F.col("position") + F.col("start")).drop("range", "start"))


def dealt_anew(rows: DataFrame, id_col: str, columns: Sequence[str], seed: int) -> DataFrame:
    """Deal the values of each column out at random among all rows, each value once.

    ``id_col`` is unique and not null.  Values are dealt as text.  Returns ``id_col``,
    ``series`` (the column's name) and ``value``.  The same rows and seed give the same
    result, however the rows are partitioned."""
    def ordered(side: str, *values: Column) -> DataFrame:
        cells = rows.select(id_col, F.explode(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).cast("string").alias("value")) for c in columns])).alias("x"))
        keyed = cells.select(F.col(id_col), "x.series", *values, F.xxhash64(F.lit(seed), F.lit(side), "x.series", F.col(id_col)).alias("key"))
        return numbered(keyed, "series", ["key", id_col])

    given = ordered("given", F.col("x.value").alias("value")).select("series", "position", "value")
    return ordered("taken").select(id_col, "series", "position").join(given, ["series", "position"]).drop("position")
