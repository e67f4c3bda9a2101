"""Dashboard CSV exports: shards of CSV text read into typed snapshot rows.

Each export file is stored as shards of at most a few hundred records (one
row per shard: ``file_name``, ``shard``, ``body``).  A shard's text is split
into records inside the task by Python's ``csv`` module (quoted commas,
doubled quotes and newlines inside quoted fields), emitting raw text fields;
typing, NA tokens and number parsing are then Spark expressions.  Shards are
spread over tasks by Spark like any other rows.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.schema import SNAPSHOT_COLUMNS, SNAPSHOT_FIELDS

#: Whole-field tokens read as missing values.
NA_TOKENS = ["NA", "N/A", "null", "NaN", "n/a", "#N/A"]

_RAW_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("shard", T.LongType()),
     T.StructField("record_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SNAPSHOT_COLUMNS])


def _split_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split each shard body into records of raw text fields, by header name."""
    for pdf in batches:
        out = []
        for file_name, shard, body in zip(pdf["file_name"], pdf["shard"], pdf["body"]):
            reader = csv.reader(io.StringIO(body, newline=""))
            header = next(reader, None)
            if header is None:
                continue
            index = {name: i for i, name in enumerate(header)}
            for record_no, fields in enumerate(reader, start=1):
                row = [file_name, int(shard), record_no]
                for c in SNAPSHOT_COLUMNS:
                    i = index.get(c)
                    row.append(fields[i] if i is not None and i < len(fields) else None)
                out.append(row)
        yield pd.DataFrame(out, columns=_RAW_SCHEMA.fieldNames())


def _missing(c: str):
    v = F.col(c)
    return F.when((v == "") | v.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(v)


def _whole(c):
    """Count text such as '123' or '123.0' as a whole number."""
    stripped = F.regexp_replace(c, r"\.0*$", "")
    return F.coalesce(stripped.try_cast("bigint"), c.try_cast("double").try_cast("bigint"))


def _typed(name: str, dtype: T.DataType):
    v = _missing(name)
    if isinstance(dtype, T.TimestampType):
        return F.try_to_timestamp(v)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(v)
    if isinstance(dtype, T.BooleanType):
        return v.try_cast("boolean")
    if isinstance(dtype, T.LongType):
        return _whole(v)
    return v


def read_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed snapshot rows of CSV export files (one header line each).

    Spark's CSV reader splits records itself (quoted fields may span lines,
    doubled quotes escape a quote); every field is read as text with an
    explicit schema, then typed like the stored shards.  ``source_file`` names
    the file a row came from.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in SNAPSHOT_COLUMNS])
    raw = (spark.read.schema(schema).option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"').option("nullValue", "\u0000")
           .option("emptyValue", "").option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(paths))
    return raw.select(F.input_file_name().alias("source_file"),
                      *[_typed(n, t).cast(t).alias(n) for n, t in SNAPSHOT_FIELDS])


def csv_union_scan(exports: DataFrame) -> DataFrame:
    """Typed snapshot rows of every export shard, with file, shard and the
    record's 1-based position in its shard.

    Stored shards with the same number are copies of one shard; one copy is
    read.
    """
    shards = exports.select("file_name", "shard", "body").dropDuplicates(["shard"])
    raw = shards.mapInPandas(_split_shards, _RAW_SCHEMA)
    return raw.select("file_name", "shard", "record_no",
                      *[_typed(n, t).cast(t).alias(n) for n, t in SNAPSHOT_FIELDS])
