"""Ingest of landed items as raw JSON lines.

Whole items are kept as VARIANT, so fields that the source adds later are stored before
any code knows them.  The known fields go on to the snapshot table; lines that are no
complete JSON object are set aside with their text.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.plans.ingest import append_new_keys, flatten_videos
from chartlake.schema import VIDEO_ITEM_SCHEMA
from chartlake.session import materialize, temporary_tables


def _field_tree(schema: StructType) -> dict:
    return {f.name: _field_tree(f.dataType) if isinstance(f.dataType, StructType) else {} for f in schema.fields}


def undeclared_paths(line: str | None, declared: dict) -> list[str] | None:
    """Sorted dotted paths of the values in fields that ``declared`` lacks; ``None`` if the
    line is no complete JSON object.  A list, and an empty object, is one value."""
    try:
        item = json.loads(line or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(item, dict):
        return None
    found, todo = [], [("", item, declared)]
    while todo:
        prefix, fields, known = todo.pop()
        for name, value in fields.items():
            if isinstance(value, dict) and value and (name not in known or known[name]):
                todo.append((f"{prefix}{name}.", value, known.get(name, {})))
            elif name not in known:
                found.append(prefix + name)
    return sorted(found)


def _with_unknown_fields(lines: DataFrame) -> DataFrame:
    declared = _field_tree(VIDEO_ITEM_SCHEMA)

    @F.pandas_udf("array<string>")
    def paths(line: pd.Series) -> pd.Series:
        return line.map(lambda text: undeclared_paths(text, declared))

    return lines.select("line_no", "line", F.try_parse_json("line").alias("item"), paths("line").alias("unknown_fields"))


def ingest_raw_lines(spark: SparkSession, lines: DataFrame, channels: DataFrame, items_path: str, quarantine_path: str, table_path: str,
                     extra: str = "liveStreamingDetails.concurrentViewers") -> DataFrame:
    """Store the landed ``lines`` (``line_no``, ``line``) and append their new natural keys
    to the snapshot table at ``table_path``.

    Whole items are appended to ``items_path``.  Lines that are no complete JSON object, or
    that name a field twice, are appended to ``quarantine_path``.

    Returns one row per line: whether it is ``broken`` and then its text, else the video id,
    the paths of fields that no schema declares, and the value at the path ``extra`` as text.
    """
    with temporary_tables(spark):
        checked = materialize(_with_unknown_fields(lines), "raw_lines", keep=True)
        broken = F.col("item").isNull() | F.col("unknown_fields").isNull()
        whole = checked.where(~broken)
        whole.select("line_no", "item", "unknown_fields").write.mode("append").parquet(items_path)
        checked.where(broken).select("line_no", "line").write.mode("append").parquet(quarantine_path)
        known = whole.select(F.from_json("line", VIDEO_ITEM_SCHEMA).alias("known")).select("known.*")
        append_new_keys(spark, flatten_videos(known, channels), table_path)
    value = lambda path: F.when(~broken, F.try_variant_get("item", f"$.{path}", "string"))
    return checked.select("line_no", broken.alias("broken"), F.when(broken, F.col("line")).alias("broken_line"), value("id").alias("video_id"),
                          F.when(~broken, F.col("unknown_fields")).alias("unknown_fields"), value(extra).alias("extra_value"))
