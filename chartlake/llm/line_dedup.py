"""Removal of lines that many documents share, such as menus and footers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EDGES = " \t\n\x0b\f\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space, A-Z lower-cased; None if short."""
    line = line.strip(_EDGES)
    if len(line) < min_chars:
        return None
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest()


def _line_rows(min_chars: int):
    """Each document's distinct line keys, one per row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                own = {line_key(line, min_chars) for line in (text.as_py() or "").split("\n")} - {None}
                keys += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["line", "doc_id"])

    return run


def _without(min_chars: int):
    """Column function: a text without the lines whose keys are listed."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def cut(texts: pa.Array, listed: pa.Array) -> pa.Array:
        kept, before, after = [], [], []
        for text, keys in zip(texts, listed, strict=True):
            lines = (text.as_py() or "").split("\n")
            before.append(len(lines))
            if keys.is_valid:
                drop = set(keys.as_py())
                lines = [line for line in lines if line_key(line, min_chars) not in drop]
            after.append(len(lines))
            kept.append("\n".join(lines))
        dropped = [a - b for a, b in zip(before, after, strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    return cut


def drop_shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the
    document with the smallest id among those that hold them.

    Lines are compared without outer white space and with A-Z lower-cased;
    lines of fewer than ``min_chars`` characters always stay.  The lines that
    stay keep their order and are joined by a newline.

    Returns all rows and columns of ``docs`` with the new text, plus ``n_lines``
    (before) and ``n_dropped``, which replace columns of these names.  A null or
    empty text is one empty line and becomes "".  Rows that share an id are one
    document.  Rows without an id keep their lines and count for nothing.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    lines = texts.mapInArrow(_line_rows(min_chars), "line binary, doc_id long").distinct()
    shared = lines.groupBy("line").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first")).where(F.col("docs") >= min_docs)
    drops = (lines.join(shared, "line").where("doc_id != first")
             .groupBy(F.col("doc_id").alias("__drop_id")).agg(F.collect_list("line").alias("__drop")))
    cut = _without(min_chars)(F.col(text_col), F.col("__drop"))
    return (docs.join(drops, docs[id_col].cast("long") == drops["__drop_id"], "left").withColumn("__cut", cut)
            .withColumns({text_col: F.col("__cut.text"), "n_lines": F.col("__cut.n_lines"), "n_dropped": F.col("__cut.n_dropped")})
            .drop("__drop_id", "__drop", "__cut"))
