"""Keep one row per key, chosen by an explicit ordering.

``row_number() == 1`` over a window partitioned by the key plans a partial
``WindowGroupLimit`` before the shuffle: each map task keeps only its best row
per key, so a key that holds a large share of the table ships one row per map
partition, not all of its rows.  Every ordering ends in a full tie-break over
the remaining columns, so the chosen row does not depend on partitioning.

A caller that needs few columns names them: the others are dropped before the
shuffle and Parquet never reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.schema import COUNT_COLUMNS, COUNTRY_NAME_ORDER, NATURAL_KEY


def first_per_key(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column],
                  tie_break: bool = True) -> DataFrame:
    """One row per ``keys``: the first by ``ordering`` (then by every other
    column ascending, nulls last, when ``tie_break``)."""
    order = list(ordering)
    if tie_break:
        used = set(keys)
        order += [F.col(c).asc_nulls_last() for c in df.columns if c not in used]
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def counts_desc() -> list[Column]:
    """Higher views, then likes, then comments first; nulls last."""
    return [F.col(c).desc_nulls_last() for c in COUNT_COLUMNS]


def country_name_rank(country: Column | str = "video_trending_country") -> Column:
    """Position of a chart in country-name order (1..9); other codes after."""
    c = F.col(country) if isinstance(country, str) else country
    pos = F.array_position(F.array(*[F.lit(x) for x in COUNTRY_NAME_ORDER]), c)
    return F.when(pos > 0, pos).otherwise(F.lit(len(COUNTRY_NAME_ORDER) + 1))


def _narrowed(snapshots: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """The named columns, the natural key and the counts; all when ``None``."""
    if columns is None:
        return snapshots
    wanted = {*NATURAL_KEY, *COUNT_COLUMNS, *columns}
    return snapshots.select(*[c for c in snapshots.columns if c in wanted])


def first_appearance(snapshots: DataFrame, columns: Sequence[str] | None = None, then: Sequence[Column] = ()) -> DataFrame:
    """Each video's earliest chart row: earliest date, then country code, then
    higher views, likes, comments (nulls last), then by ``then``; exact copies
    become one row."""
    order = [F.col("video_trending_date").asc_nulls_last(),
             F.col("video_trending_country").asc_nulls_last(), *counts_desc(), *then]
    return first_per_key(_narrowed(snapshots, columns), ["video_id"], order)


def unique_videos(snapshots: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per video in export-file order: the chart first by country
    name, then the earliest date, then higher views, likes, comments."""
    order = [country_name_rank().asc(), F.col("video_trending_country").asc_nulls_last(),
             F.col("video_trending_date").asc_nulls_last(), *counts_desc()]
    return first_per_key(_narrowed(snapshots, columns), ["video_id"], order)
