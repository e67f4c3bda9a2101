"""Reading the stored tables.

Every table lives as Parquet under a base folder (``<base>/<name>.parquet``),
either one file or a partitioned folder.  Readers select columns by name so
that Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.schema import COUNTRY_CODES, SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS, SNAPSHOT_SCHEMA


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Any stored table by name."""
    return spark.read.parquet(table_path(base, name))


def table_state(spark: SparkSession, base: str, name: str) -> tuple[int, int]:
    """Bytes and time of the last change of a stored table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime()


def snapshots_from(df: DataFrame) -> DataFrame:
    """The 28 snapshot columns in table order with their declared types; columns
    that a table lacks are null."""
    return df.select(*[(F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in SNAPSHOT_FIELDS])


def read_stored_snapshots(spark: SparkSession, path: str, more: str = "") -> DataFrame:
    """A snapshot table that a job keeps at ``path``, which may be empty.

    Columns that it lacks are null.  ``more`` declares further columns."""
    extra = StructType.fromDDL(more).fields if more else []
    return spark.read.schema(StructType([*SNAPSHOT_SCHEMA.fields, *extra])).parquet(path)


def read_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """The trending snapshot history."""
    return snapshots_from(read_table(spark, base, "trending_snapshots"))


def snapshot_scan(snapshots: DataFrame, countries: Sequence[str] | None = None) -> DataFrame:
    """Rows of the chosen countries (exact codes); all nine when ``None``.

    On a table partitioned by country the filter prunes whole partitions.
    """
    wanted = list(countries) if countries is not None else list(COUNTRY_CODES)
    return snapshots.where(F.col("video_trending_country").isin(wanted)).select(*SNAPSHOT_COLUMNS)


def label_scan(snapshots: DataFrame) -> DataFrame:
    """The four label inputs of every row, tagged with its country."""
    return snapshots.select(
        "video_id", F.col("video_trending_country").alias("country"),
        "video_view_count", "video_like_count", "video_comment_count")


def read_lexicon(spark: SparkSession, base: str) -> DataFrame:
    """Keyword lexicon rows (lexicon, lang, word)."""
    return read_table(spark, base, "keyword_lexicon").select("entry_id", "lexicon", "lang", "word")


def read_scoring_requests(spark: SparkSession, base: str) -> DataFrame:
    """Submitted scoring requests."""
    return read_table(spark, base, "scoring_requests")


def union_country_tables(spark: SparkSession, paths_by_country: dict[str, str],
                         fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """One snapshot frame from per-country tables, each row tagged with its
    country (the tag replaces any stored country column).

    Tables are aligned by column name; a column missing from one table is
    null in its rows.  The union is lazy: no table is read until an action,
    and a later filter on the country skips the other tables' scans.  The reader
    ``options`` apply to every table.
    """
    return snapshots_from(_tagged_union(spark, paths_by_country, fmt, options, "video_trending_country"))


def _tagged_union(spark: SparkSession, paths_by_country: dict[str, str], fmt: str, options: dict[str, str] | None, tag: str) -> DataFrame:
    """All tables by column name, with the country's code in column ``tag``."""
    frames = [spark.read.format(fmt).options(**(options or {})).load(path).withColumn(tag, F.lit(code))
              for code, path in sorted(paths_by_country.items())]
    if not frames:
        raise ValueError("no country tables given")
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.withColumns({name: F.lit(None) for name in SNAPSHOT_COLUMNS if name not in union.columns})


def import_country_tables(spark: SparkSession, paths_by_country: dict[str, str], path: str,
                          fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Move per-country tables into one new table at ``path``, partitioned by
    ``country``, and read it back.  Stored values stay as they are."""
    union = _tagged_union(spark, paths_by_country, fmt, options, "country")
    rows = union.select(*[F.col(n).cast(t).alias(n) for n, t in SNAPSHOT_FIELDS], "country")
    rows.write.mode("error").partitionBy("country").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*SNAPSHOT_COLUMNS, "country")
