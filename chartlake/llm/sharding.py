"""Shards of nearly equal size by a k-d tree over document metadata.

A part of the corpus is cut at the weighted median of its widest metadata
dimension until every part is one shard.  Medians come from sums over ever
finer ranges of the dimension, so no task holds all values of a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chartlake.session import materialize

#: Bits of a place on a dimension, and of the hashes that order equal places.
PLACE_BITS, HASH_BITS = 20, 31
#: Ranges summed at once when a median is looked for, as a power of two.
STEP_BITS = 17
#: A cut may miss its goal by this share of a shard before it goes through a
#: group of equal texts.
TOLERANCE = 0.02
#: Documents numbered together.
NUMBERED = 20_000


def _places(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """Place of a row on each dimension, 0 to 2 ** PLACE_BITS - 1: numbers by the
    logarithm of their distance from the least one, other values by a hash."""
    top = (1 << PLACE_BITS) - 1
    numbers = [d for d in dimensions if isinstance(docs.schema[d].dataType, NumericType)]
    def number(d: str) -> Column:
        value = F.col(d).cast("double")
        return F.when(F.abs(value) < float("inf"), value)

    bounds = docs.agg(F.count("*"), *(f(number(d)) for d in numbers for f in (F.min, F.max))).first()
    found = []
    for d in dimensions:
        if d in numbers:
            low, high = (bounds[1 + 2 * numbers.index(d) + i] or 0.0 for i in range(2))
            share = F.log1p(number(d) - F.lit(low)) / F.log1p(F.lit((high - low) or 1.0))
        else:
            share = F.expr(f"(xxhash64(`{d}`) & 65535) / 65535D")
        found.append(F.coalesce((share * top).cast("long"), F.lit(0)))
    return found


def _weighted_cuts(rows: DataFrame, goals: DataFrame, key: str, bits: int) -> DataFrame:
    """The key on which each part's goal weight falls (``at``), the weight below
    that key (``below``) and the key's own weight (``own``)."""
    found = goals.select("part", "goal", F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("below"))
    while bits:
        before, bits = bits, max(0, bits - STEP_BITS)
        sums = (rows.select("part", "size", key).join(found, "part").where(F.shiftright(key, before) == F.col("at"))
                .groupBy("part", "goal", "below", F.shiftright(key, bits).alias("range")).agg(F.sum("size").alias("own")))
        upto = F.col("below") + F.sum("own").over(Window.partitionBy("part").orderBy("range"))
        hit = F.struct("range", "upto", "own")
        found = materialize(
            sums.withColumn("upto", upto).groupBy("part", "goal")
            .agg(F.coalesce(F.min(F.when(F.col("upto") >= F.col("goal"), hit)), F.max(hit)).alias("hit"))
            .select("part", "goal", F.col("hit.range").alias("at"), (F.col("hit.upto") - F.col("hit.own")).alias("below"),
                    F.col("hit.own").alias("own")), "shard-cuts")
    return found


def _halve(rows: DataFrame, axes: list[str], tolerated: float) -> DataFrame:
    """Cut every part that is to become several shards in two."""
    undecided = rows.where("shards > 1")
    widths = F.array(*(F.max(d) - F.min(d) for d in axes))
    goals = materialize(
        undecided.groupBy("part", "shards").agg(F.sum("size").alias("bytes"), widths.alias("widths"))
        .select("part", (F.col("bytes") * F.expr("shards div 2") / F.col("shards")).alias("goal"),
                (F.array_position("widths", F.array_max("widths")) - 1).cast("int").alias("axis")), "shard-goals")
    place = F.array(*axes)[F.col("axis")]
    keyed = rows.join(goals.select("part", "axis"), "part", "left").withColumn(
        "key", F.when(F.col("shards") > 1, F.shiftleft(place, HASH_BITS) + F.col("text_hash")))
    cuts = _weighted_cuts(keyed.where("shards > 1"), goals, "key", PLACE_BITS + HASH_BITS)
    short, over = F.col("goal") - F.col("below"), F.col("below") + F.col("own") - F.col("goal")
    cuts = cuts.withColumn("last_id", F.when(F.least(short, over) <= tolerated, F.when(short < over, -1).otherwise(1 << HASH_BITS)))
    divided = cuts.where("last_id IS NULL").select("part", short.alias("goal"), F.col("at").alias("key"))
    if not divided.isEmpty():
        equal = keyed.join(divided.select("part", "key"), ["part", "key"])
        ids = _weighted_cuts(equal, divided, "id_hash", HASH_BITS).select("part", F.col("at").alias("id_at"))
        cuts = cuts.join(ids, "part", "left").withColumn("last_id", F.coalesce("last_id", "id_at"))
    left = (F.col("key") < F.col("at")) | ((F.col("key") == F.col("at")) & (F.col("id_hash") <= F.col("last_id")))
    half = F.expr("shards div 2")
    return materialize(
        keyed.join(cuts.select("part", "at", "last_id"), "part", "left").select(
            *(c for c in rows.columns if c not in ("part", "shards")),
            F.when((F.col("shards") == 1) | left, F.col("part")).otherwise(F.col("part") + half).alias("part"),
            F.when(F.col("shards") == 1, 1).when(left, half).otherwise(F.col("shards") - half).cast("int").alias("shards")),
        "shard-parts")


def kd_shards(docs: DataFrame, shards: int, dimensions: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put all documents into ``shards`` shards of nearly equal bytes.

    A document weighs the UTF-8 bytes of its text plus 1.  Documents at one place
    of a dimension are ordered by a hash of their text, so that equal texts with
    equal metadata stay in one shard; only a group that would put a cut off its
    goal by more than 2 % of a shard is divided, by a hash of the id.

    Returns for each row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard``
    (from 0) and ``slot``, its number within the shard, from 0 without gaps.  Null
    texts weigh 1, null, NaN and infinite metadata comes first, and repeated rows each get a slot.
    An empty table gives an empty result; with few documents some shards may
    stay empty.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text_col, F.lit("")).cast("binary")).alias("text_crc32"),
        F.expr(f"xxhash64(`{text_col}`) & {(1 << HASH_BITS) - 1}").alias("text_hash"),
        F.expr(f"xxhash64(`{id_col}`, 7) & {(1 << HASH_BITS) - 1}").alias("id_hash"),
        *(p.alias(f"d{i}") for i, p in enumerate(_places(docs, dimensions))),
        F.lit(0).alias("part"), F.lit(shards).alias("shards")), "shard-rows")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    for _ in range((shards - 1).bit_length()):
        rows = _halve(rows, [f"d{i}" for i in range(len(dimensions))], TOLERANCE * total / shards)

    rows = rows.withColumn("batch", F.expr(f"pmod(id_hash, {-(-count // NUMBERED) or 1})"))
    before = F.sum("rows").over(Window.partitionBy("part").orderBy("batch")) - F.col("rows")
    starts = rows.groupBy("part", "batch").agg(F.count("*").alias("rows")).select("part", "batch", before.alias("before"))
    number = F.row_number().over(Window.partitionBy("part", "batch").orderBy("doc_id", "text_crc32")) - 1
    return (rows.withColumn("number", number).join(starts, ["part", "batch"])
            .select("doc_id", "size", "text_crc32", F.col("part").cast("int").alias("shard"), (F.col("before") + F.col("number")).alias("slot")))
