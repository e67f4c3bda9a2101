"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each set of word shingles gets a signature of ``CHUNKS * CHUNK_VALUES`` MinHash
values of 16 bits.  Two sets of similarity s differ in about a share 1 - s of
these values.  A pair that differs in fewer than ``2 * CHUNKS`` values has, by the
pigeonhole principle, a chunk with at most one difference; every chunk is
therefore indexed once for each value left out, and such pairs always meet.
Of the pairs at similarity 0.8, which may differ more, about 1 in 350,000 never
meets.  Pairs that meet are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.components import connected_components
from chartlake.llm.words import WHITESPACE, byte_table, hash_words, mix, shingle_sets, text_chunks
from chartlake.session import materialize

CHUNKS = 12
CHUNK_VALUES = 6
#: Shingles hashed at once, so that they stay in the processor's cache.
BLOCK = 1 << 15
#: Shingles in a block of documents that are compared with another block.
BLOCK_SHINGLES = 1_000_000

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) | np.uint64(1)


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values (16 bits each) of sets that are not empty."""
    out = np.empty((len(bounds) - 1, len(_FACTORS)), dtype=np.uint16)
    begin = 0
    while begin < len(out):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + BLOCK, "right")) - 1)
        own, cuts = sets[bounds[begin]:bounds[end]], bounds[begin:end] - bounds[begin]
        for k, factor in enumerate(_FACTORS):
            out[begin:end, k] = (mix(np.minimum.reduceat(own * factor, cuts)) & np.uint64(0xFFFF)).astype(np.uint16)
        begin = end
    return out


def _set_rows(words: int, with_hashes: bool):
    """Shingle-set size, 128-bit set key and signature (or all hashes) per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = byte_table(WHITESPACE, lower=True)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                sets, bounds = shingle_sets(hash_words(part.column("text"), table), words)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                cuts = bounds[:-1][full]
                keys = np.zeros((2, len(n)), dtype=np.uint64)
                if len(full):
                    keys[0, full] = np.add.reduceat(sets, cuts)
                    keys[1, full] = np.add.reduceat(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), cuts)
                columns = [part.column("doc_id"), pa.array(n), *(pa.array(k.view(np.int64)) for k in keys)]
                if with_hashes:
                    own = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(sets.view(np.int64)))
                    out = pa.RecordBatch.from_arrays([*columns, own], ["doc_id", "n", "key_a", "key_b", "hashes"])
                    same = [np.asarray(part.column(k)) == keys[i].view(np.int64) for i, k in enumerate(("key_a", "key_b"))]
                    yield out.filter(pa.array(same[0] & same[1]))
                else:
                    found = [None] * len(n)
                    if len(full):
                        for i, row in zip(full, signatures(sets, np.append(cuts, len(sets))), strict=True):
                            found[i] = row.tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array(found, pa.binary())], ["doc_id", "n", "key_a", "key_b", "signature"])

    return run


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each signature, chunk and value left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
        values = mix(values.reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64)
                     + (np.arange(CHUNK_VALUES, dtype=np.uint64) << np.uint64(16)))
        values += mix(np.arange(1, CHUNKS + 1, dtype=np.uint64))[None, :, None] * values
        left_out = np.arange(1, CHUNKS * CHUNK_VALUES + 1, dtype=np.uint64).reshape(CHUNKS, CHUNK_VALUES)
        keys = mix(values.sum(axis=2, dtype=np.uint64)[:, :, None] - values + mix(left_out)[None]).reshape(len(values), -1)
        for begin in range(0, len(keys), 4096):
            own = keys[begin:begin + 4096]
            repeat = np.repeat(np.arange(begin, begin + len(own)), own.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.reshape(-1).view(np.int64)), batch.column("doc_id").take(pa.array(repeat)),
                 batch.column("n").take(pa.array(repeat))], ["key", "doc_id", "n"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("hashes").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("both", both)
            .where(F.lit(100) * F.col("both") >= F.lit(percent) * (F.col("n_a") + F.col("n_b") - F.col("both")))
            .select("a", "b"))


def _compare_across(percent: int):
    """Links between documents of different components in one block of sets."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, component, n = (table.column(c).to_numpy() for c in ("doc_id", "component", "n"))
        own = table.column("hashes").combine_chunks()
        _, at = np.unique(own.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), n)
        order = np.argsort(at, kind="stable")
        holders, first = owner[order], np.concatenate(([0], np.cumsum(np.bincount(at))))
        bounds = np.concatenate(([0], np.cumsum(n)))
        names, where, sizes = np.unique(component, return_inverse=True, return_counts=True)
        found = []
        for i in np.flatnonzero(where != sizes.argmax()):
            mine = at[bounds[i]:bounds[i + 1]]
            both = np.bincount(np.concatenate([holders[first[x]:first[x + 1]] for x in mine]), minlength=len(ids))
            alike = np.flatnonzero((100 * both >= percent * (n + n[i] - both)) & (where != where[i]))
            _, one = np.unique(where[alike], return_index=True)
            found += [(ids[i], ids[j]) for j in alike[one]]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links_across(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that comparing with the centres has missed.

    Components that still share an index entry form a cluster.  A cluster's
    sets are cut into blocks of about ``BLOCK_SHINGLES``; each pair of blocks is
    one unit of work, which counts common shingles through an inverted index
    and returns one link for a document and a component, not all pairs.
    """
    placed = (members.join(groups, members.doc_id == groups.node, "left")
              .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsure = materialize(placed.join(split.select("key", "low"), "key").select("doc_id", "component", "low").distinct(), "unsure")
    clusters = connected_components(unsure.select("low", "component"))
    rows = unsure.select("doc_id", "component").distinct().join(clusters.withColumnRenamed("component", "cluster"),
                                                                 F.col("component") == F.col("node"))
    rows = materialize(rows.join(sets, "doc_id").select("cluster", "component", "doc_id", "n", "hashes"), "unsure-sets")
    blocks = rows.groupBy("cluster").agg(F.ceil(F.sum("n") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = rows.join(blocks, "cluster").withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)"))
    return (placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")})
            .groupBy("cluster", "one", "two").applyInArrow(_compare_across(percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of
    at least ``percent`` / 100, directly or through other documents.

    Words are runs of characters other than white space, A-Z lower-cased.
    Returns for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its group) and ``kept`` (true for the
    document that stands for its group); other columns are not read.

    A document of fewer than ``shingle_words`` words has its whole sequence as
    its only shingle.  One without words, or a null text, is linked with
    nothing.  Rows that share an id are one document, so they share a group.
    Rows without an id have a null ``component_id`` and are always kept.  An
    empty table gives an empty result.

    Equal sets are linked by one grouping and only one of them is indexed.
    Within an index entry every document is compared with one of them, the
    centre; where that leaves several groups, members of different groups are
    compared too.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialize(docs.mapInArrow(
        _set_rows(shingle_words, False), "doc_id long, n long, key_a long, key_b long, signature binary"), "shingle-sets")
    known = rows.where("n > 0 AND doc_id IS NOT NULL")
    distinct = materialize(
        known.groupBy("key_a", "key_b").agg(
            F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.min("signature").alias("signature")),
        "distinct-sets")

    entries = distinct.mapInArrow(_index_rows, "key long, doc_id long, n long")
    # A key's bits put its documents in an order of their own, so that a large
    # group of copies meets many different centres.
    shared = (entries.groupBy("key").agg(F.expr("min(doc_id ^ key)").alias("low"), F.expr("max(doc_id ^ key)").alias("high"))
              .where("low < high").select("key", F.expr("low ^ key").alias("centre")))
    members = materialize(entries.join(shared, "key"), "index-members")

    wanted = members.select("doc_id").distinct().join(distinct.select("doc_id", "key_a", "key_b"), "doc_id")
    sets = materialize(docs.join(wanted, "doc_id").mapInArrow(
        _set_rows(shingle_words, True), "doc_id long, n long, key_a long, key_b long, hashes array<long>")
        .dropDuplicates(["doc_id"]), "candidate-sets")

    to_centre = (members.where("doc_id != centre")
                 .select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")).distinct())
    links = materialize(_confirmed(to_centre, sets, percent).union(
        known.join(distinct.select("key_a", "key_b", F.col("doc_id").alias("a")), ["key_a", "key_b"])
        .where("a != doc_id").select("a", F.col("doc_id").alias("b"))), "links")

    groups = connected_components(links)
    more = materialize(_links_across(members, groups, sets, percent), "more-links")
    if not more.isEmpty():
        groups = connected_components(groups.union(more))
    return (rows.join(groups, rows.doc_id == groups.node, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
