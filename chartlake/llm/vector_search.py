"""Exact highest inner products of integer vectors, by MaxScore.

A component is a query's term, and all vectors hold a weight for it.  Vectors lie
in shards, each with the weights of one component side by side (its postings) and
their range, which bounds what the component can add to a score.  In each shard a
query's components with the smallest bounds, as many as cannot reach its lowest
wanted score by themselves, are non-essential: only the others are traversed for
all vectors.  The non-essential ones are then probed, from the largest bound down,
for those vectors that can still compete.  The best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import materialize, temporary_tables

#: Components in a shard or in a block of queries.
SHARD_VALUES = 1 << 17
#: Vectors of each shard that are scored in full, for a first lowest wanted score.
FIRST_VECTORS = 256
#: Scores below this are exact in floating point.
_EXACT = 2**53

_PACKED = "ids array<long>, rows array<long>, sizes array<int>, values array<long>"


def whole_components(vector: Column | str, scale: float) -> Column:
    """``floor(scale * x)`` of every component x; null for a null vector and for
    one that holds a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put vectors into shards, one row each."""
    for batch in batches:
        width = max(1, *(len(x) for x in batch.column("values"))) if batch.num_rows else 1
        step = max(1, SHARD_VALUES // width)
        for begin in range(0, batch.num_rows, step):
            part = batch.slice(begin, step)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], pa.list_(kind)) for x, kind in (
                    (part.column("id").to_numpy(), pa.int64()), (part.column("row").to_numpy(), pa.int64()),
                    ([len(x) for x in part.column("values")], pa.int32()), (part.column("values").flatten().to_numpy(), pa.int64()))],
                ["ids", "rows", "sizes", "values"])


def _matrix(values: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """One vector a row; missing components are 0."""
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def best_products(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, vector index and score of each query's ``k`` best vectors.

    ``own`` has the index of each query among the vectors, or -1; a query never
    finds itself.  Equal scores go to the smaller id.
    """
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    largest = sum(int(a) * max(abs(int(b)), abs(int(c))) for a, b, c in zip(abs(queries.astype(float)).max(axis=0), low, high, strict=True))
    kind = np.float64 if largest < _EXACT else object
    queries, postings, low, high = queries.astype(kind), vectors.T.astype(kind), low.astype(kind), high.astype(kind)
    bounds = np.maximum(queries * low, queries * high)
    every = np.arange(len(queries))

    first = queries @ postings[:, :FIRST_VECTORS]
    known = np.ones(first.shape, dtype=bool)
    known[every[(own >= 0) & (own < first.shape[1])], own[(own >= 0) & (own < first.shape[1])]] = False
    found_query, found_vector = np.nonzero(known)
    found = [(found_query, found_vector, first[known])]
    if first.shape[1] > k and vectors.shape[0] > first.shape[1]:
        ranked = np.sort(np.where(known, first, first.min() - 1), axis=1)
        wanted = ranked[:, -k]
    else:
        wanted = np.full(len(queries), -largest - 1, dtype=kind)

    order = np.argsort(bounds.astype(float), axis=1, kind="stable")
    sums = np.cumsum(np.take_along_axis(bounds, order, 1), axis=1)
    spare = (sums < wanted[:, None]).cumprod(axis=1).sum(axis=1).astype(int)  # non-essential components
    optional = np.zeros(queries.shape, dtype=bool)
    np.put_along_axis(optional, order, np.arange(queries.shape[1]) < spare[:, None], axis=1)
    score = np.where(optional, 0, queries) @ postings[:, FIRST_VECTORS:]
    left = np.where(spare > 0, sums[every, np.maximum(spare, 1) - 1], 0)
    at, vector = np.nonzero(score + left[:, None] >= wanted[:, None])
    score, left, vector, spare = score[at, vector], left[at], vector + FIRST_VECTORS, spare[at]
    while (spare > 0).any():
        probed = spare > 0
        spare = np.maximum(spare - 1, 0)
        component = order[at, spare]
        score = score + np.where(probed, queries[at, component] * postings[component, vector], 0)
        left = left - np.where(probed, bounds[at, component], 0)
        keep = score + left >= wanted[at]
        at, vector, score, left, spare = at[keep], vector[keep], score[keep], left[keep], spare[keep]
    keep = own[at] != vector
    found.append((at[keep], vector[keep], score[keep]))

    at, vector, score = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids[vector], -score, at))
    at, vector, score = at[order], vector[order], score[order]
    best = np.arange(len(at)) - np.searchsorted(at, at) < k
    return at[best], vector[best], score[best]


def _search(k: int):
    """The best vectors of one shard for one block of queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names}
                width = int(max(cell["sizes"].max(), cell["query_sizes"].max()))
                place = {row: at for at, row in enumerate(cell["rows"].tolist())}
                at, vector, score = best_products(
                    _matrix(cell["query_values"], cell["query_sizes"], width), _matrix(cell["values"], cell["sizes"], width),
                    np.array([place.get(row, -1) for row in cell["query_rows"].tolist()]), cell["ids"], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell["query_rows"][at]), pa.array(cell["query_ids"][at]), pa.array(cell["ids"][vector]),
                     pa.array(score.clip(-(2**63), 2**63 - 1).tolist() if score.dtype == object else score.astype(np.int64), pa.int64())],
                    ["query_row", "query_id", "vec_id", "score"])

    return run


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "values") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query row.

    ``vectors`` has an id and an array of whole numbers; the rows where
    ``is_query`` holds are the queries, and every other row is a candidate, also
    one with the same vector or the same id.  Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; equal scores go to the smaller id; a query with
    fewer than ``k`` other rows gets them all.

    Rows without an id, without a vector or with a null component take no part.
    Of vectors of different lengths, missing components count as 0.  Rows that
    repeat are queries of their own.  A score beyond the range of a long becomes
    the nearest long.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("values"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    with temporary_tables(vectors.sparkSession):
        rows = materialize(rows.where("id IS NOT NULL AND forall(values, x -> x IS NOT NULL)").withColumn("row", F.monotonically_increasing_id()), "vectors")
        shards = materialize(rows.drop("asks").mapInArrow(_pack, _PACKED), "vector-shards")
        queries = materialize(rows.where("asks").drop("asks").mapInArrow(_pack, _PACKED), "vector-queries")
        pairs = shards.crossJoin(queries.withColumnsRenamed({name: f"query_{name}" for name in queries.columns}))
        best = pairs.mapInArrow(_search(k), "query_row long, query_id long, vec_id long, score long")
        order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
        return materialize(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                           .select("query_id", "rank", "vec_id", "score"), "nearest-vectors", keep=True)
