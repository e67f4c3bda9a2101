"""The snapshot table written as the dashboard's CSV exports, one per country.

Every run writes a new version and only then records it, so readers see the earlier
exports until the new ones are complete.  Nothing is deleted.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.schema import COUNTRY_NAMES, SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS
from chartlake.session import folder_exists
from chartlake.sources.csv_exports import read_csv_files

#: Quotes are doubled, and white space at the ends of a field is kept.
_CSV = {"header": True, "quote": '"', "escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

_VERSIONS = "number bigint, folder string"


def _file_name(country_name: str) -> str:
    return f"{country_name}_trending.csv"


def _as_text(name: str, dtype: T.DataType):
    c = F.col(name)
    if isinstance(dtype, T.TimestampType):
        part = F.when(F.unix_micros(c) % 1_000_000 != 0, F.date_format(c, ".SSSSSS")).otherwise("")
        return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), part, F.date_format(c, "xxx"))
    return F.initcap(c.cast("string")) if isinstance(dtype, T.BooleanType) else c.cast("string")


def _last_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    if not folder_exists(spark, f"{path}/versions"):
        return 0, None
    last = spark.read.schema(_VERSIONS).parquet(f"{path}/versions").agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"]
    return (last["number"], last["folder"]) if last else (0, None)


def write_country_exports(snapshots: DataFrame, path: str) -> str:
    """Write all rows of each of the nine countries as CSV files with a header.

    Rows of other countries are in no export; a country without rows gets only a header.
    Returns the folder of the new version, with one folder of parts for each country."""
    spark = snapshots.sparkSession
    number, _ = _last_version(spark, path)
    folder = f"version-{number + 1}-{uuid4().hex[:8]}"
    names = F.create_map(*[F.lit(x) for code, name in COUNTRY_NAMES.items() for x in (code, _file_name(name))])
    rows = snapshots.select(*[_as_text(n, t).alias(n) for n, t in SNAPSHOT_FIELDS], F.try_element_at(names, F.col("video_trending_country")).alias("file_name"))
    (rows.where("file_name IS NOT NULL").hint("rebalance", F.col("file_name")).write.options(**_CSV).partitionBy("file_name").csv(f"{path}/{folder}"))
    header = spark.createDataFrame([], ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS)).coalesce(1)
    for name in map(_file_name, COUNTRY_NAMES.values()):
        if not folder_exists(spark, f"{path}/{folder}/file_name={name}"):
            header.write.options(**_CSV).csv(f"{path}/{folder}/file_name={name}")
    spark.createDataFrame([(number + 1, folder)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{folder}"


def read_country_exports(spark: SparkSession, path: str) -> DataFrame:
    """Typed snapshot rows of the latest exports, with the ``file_name`` of each.

    Empty fields, and texts that are NA tokens, are null."""
    rows = read_csv_files(spark, f"{path}/{_last_version(spark, path)[1]}/*")
    folder = F.regexp_extract("source_file", "file_name=([^/]+)/[^/]*$", 1)
    return rows.select(F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B"))).alias("file_name"), *SNAPSHOT_COLUMNS)
