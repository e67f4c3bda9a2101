"""Removal of passages that an earlier document already holds.

Seeds are winnowed anchors: of the short word runs inside each window of
``WINDOW_WORDS`` words, the one with the smallest hash.  Equal windows have equal
anchors, so a window can only repeat where its anchor does.  Windows around anchors
that several documents share are compared by hash across documents; repeated windows
that overlap are removed as one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.words import WHITESPACE, Words, byte_table, hash_windows, hash_words, text_chunks

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
#: Bits and slices of the filter of shared anchors, 16 MB for any corpus.
FILTER_BITS = 27
FILTER_SLICES = 64


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window, its anchor's hash, and the index of its first word."""
    windows, at = hash_windows(words, WINDOW_WORDS)
    if not len(at):
        return windows, windows, at
    short, where = hash_windows(words, ANCHOR_WORDS)
    dense = np.zeros(len(words.hashes), dtype=np.uint64)
    dense[where] = short
    anchors = dense[at].copy()
    for i in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        np.minimum(anchors, dense[at + i], out=anchors)
    return windows, anchors, at


def _documents(part: pa.RecordBatch, words: Words, at: np.ndarray) -> np.ndarray:
    ids = part.column("doc_id").to_numpy(zero_copy_only=False)
    return ids[np.searchsorted(words.first, at, "right") - 1]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = byte_table(WHITESPACE, lower=False)
    for batch in batches:
        for part in text_chunks(batch, "text"):
            words = hash_words(part.column("text"), table)
            _, anchors, at = _windows(words)
            docs = _documents(part, words, at)
            new = np.ones(len(at), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(anchors[new].view(np.int64)), pa.array(docs[new])], ["anchor", "doc_id"])


def _filter_slice(table: pa.Table) -> pa.Table:
    """Bits of the anchors of one slice."""
    size = (1 << FILTER_BITS) // FILTER_SLICES
    bits = np.zeros(size, dtype=bool)
    bits[table.column("bit").to_numpy() % size] = True
    return pa.table({"slice": table.column("slice").slice(0, 1), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _window_rows(shared):
    """Windows whose anchors pass the filter.

    Of equal windows in one chunk only the smallest document's is still open;
    for the others the answer is known, and they travel by their document.  An
    open window is its row's key; a known one stands in ``known``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, table = np.frombuffer(shared.value, dtype=np.uint8), byte_table(WHITESPACE, lower=False)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                words = hash_words(part.column("text"), table)
                windows, anchors, at = _windows(words)
                bit = anchors & np.uint64((1 << FILTER_BITS) - 1)
                passed = np.flatnonzero((bits[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8))) & 1)
                windows, docs = windows[passed], _documents(part, words, at[passed])
                order = np.lexsort((docs, windows))
                windows, docs = windows[order], docs[order]
                if not len(windows):
                    continue
                new = np.concatenate(([True], windows[1:] != windows[:-1]))
                lowest = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
                known = docs != lowest
                use = new | (known & np.concatenate(([True], (docs[1:] != docs[:-1]) | new[1:])))
                key = np.where(known, docs * 2654435761 + 1, windows.view(np.int64))
                known_window = pa.array(windows.view(np.int64)[use], mask=~known[use])
                yield pa.RecordBatch.from_arrays([pa.array(key[use]), pa.array(docs[use]), known_window], ["key", "doc_id", "known"])

    return run


def _without():
    """Column function: a text without the words that the listed windows cover."""

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, listed: pa.Array) -> pa.Array:
        table = byte_table(WHITESPACE, lower=False)
        kept, before, removed = [], [], []
        for i, text in enumerate(texts):
            words = (text.as_py() or "").encode().split()
            before.append(len(words))
            if listed[i].is_valid:
                windows, at = hash_windows(hash_words(texts.slice(i, 1), table), WINDOW_WORDS)
                starts = at[np.isin(windows, listed[i].values.to_numpy().view(np.uint64))]
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + WINDOW_WORDS, -1)
                covered = np.cumsum(change)[:-1] > 0
                words = [word for word, gone in zip(words, covered.tolist(), strict=True) if not gone]
            removed.append(before[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"])

    return cut


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a run of 13 words that also stands in a
    document with a smaller id.

    Words are runs of characters other than white space, compared unchanged.
    All runs are judged on the texts as given.  Words that stay are joined by one
    space.

    Returns all rows and columns of ``docs`` with the new text, plus ``n_words``
    (before) and ``n_removed``, which replace columns of these names.  A null or
    empty text becomes "".  Rows that share an id are one document.  Rows without
    an id lose nothing and count for nothing.

    Anchors that several documents share are marked in a filter of fixed size,
    which every task reads.  A full filter lets more windows pass; the answer,
    taken from the windows themselves, stays the same.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    size = (1 << FILTER_BITS) // FILTER_SLICES
    bits = (texts.mapInArrow(_anchor_rows, "anchor long, doc_id long")
            .groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
            .select(F.expr(f"anchor & {(1 << FILTER_BITS) - 1}").alias("bit")).distinct()
            .withColumn("slice", F.expr(f"bit div {size}")))
    marked = bytearray((1 << FILTER_BITS) // 8)
    for row in bits.groupBy("slice").applyInArrow(_filter_slice, "slice long, bits binary").toLocalIterator():
        marked[row["slice"] * size // 8:(row["slice"] + 1) * size // 8] = row["bits"]
    shared = spark.sparkContext.broadcast(bytes(marked))

    windows = texts.mapInArrow(_window_rows(shared), "key long, doc_id long, known long")
    first = F.min("doc_id").over(Window.partitionBy("key"))
    repeats = (windows.withColumn("first", first).where("known IS NOT NULL OR doc_id > first")
               .groupBy(F.col("doc_id").alias("__cut_id")).agg(F.collect_list(F.coalesce("known", "key")).alias("__windows")))
    cut = _without()(F.col(text_col), F.col("__windows"))
    return (docs.join(repeats, docs[id_col].cast("long") == repeats["__cut_id"], "left").withColumn("__cut", cut)
            .withColumns({text_col: F.col("__cut.text"), "n_words": F.col("__cut.n_words"), "n_removed": F.col("__cut.n_removed")})
            .drop("__cut_id", "__windows", "__cut"))
