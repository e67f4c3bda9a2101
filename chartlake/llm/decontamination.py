"""Benchmark questions in documents, also with other numbers, names and units.

Texts are brought to a template form: a number, a run of capitalised words and a
unit after a number each become one placeholder.  Windows of this form are
joined by hash.  Where a document holds enough of a question on one alignment,
the words behind the placeholders are compared: a re-parameterised copy puts
the same new value wherever the question repeats the old one.  Windows of plain
words, without placeholders, find copies in any letter case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.words import Words, byte_table, hash_windows, hash_words, text_bytes, text_chunks
from chartlake.session import materialize

WINDOW_WORDS = 8
#: Words in a window that are not placeholders.
LEAST_PLAIN = 4
#: Share of a question's windows that a copy holds.
LEAST_SHARE = 0.5
#: Windows of questions that every task may hold.
BROADCAST_WINDOWS = 2_000_000
UNITS = ("mm cm m km kg g mg l ml s ms min h hr km2 m2 mph kmh ft in lb lbs oz mi inches feet miles meters metres kilometers "
         "kilometres grams kilograms liters litres seconds minutes hours days weeks months years percent dollars euros cents").split()

NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))
_SEPARATORS = bytes(i for i in range(128) if not chr(i).isalnum())


class Template(NamedTuple):
    """Template words of several texts, and the hash of what each stands for."""

    words: Words
    values: np.ndarray


def templates(texts: pa.Array, plain: bool = False) -> Template:
    """Template form of every text; its words as they are if ``plain``."""
    table = byte_table(_SEPARATORS, lower=True)
    words = hash_words(texts, table)
    if plain or not len(words.starts):
        return Template(words, words.hashes)
    data, _ = text_bytes(texts)
    begin = data[words.starts]
    after = data[np.minimum(words.starts + 1, len(data) - 1)]
    form = words.hashes.copy()
    number = (begin >= 48) & (begin <= 57)
    # A to Z, and the capital letters of Latin-1 in UTF-8.
    name = ((begin >= 65) & (begin <= 90)) | ((begin == 0xC3) & (after >= 0x80) & (after <= 0x9E))
    units = hash_words(pa.array([" ".join(UNITS)]), table).hashes
    unit = np.zeros(len(form), dtype=bool)
    unit[1:] = number[:-1] & np.isin(form[1:], units)
    form[number], form[name], form[unit] = NUMBER, NAME, UNIT
    first = np.zeros(len(form), dtype=bool)
    first[words.first[:-1][words.first[:-1] < len(form)]] = True
    kept = np.ones(len(form), dtype=bool)
    kept[1:] = ~(((form[1:] == NAME) & (form[:-1] == NAME) | (form[1:] == NUMBER) & (form[:-1] == NUMBER)) & ~first[1:])
    at = np.flatnonzero(kept)
    values = np.add.reduceat(words.hashes, at)
    return Template(Words(form[at], words.starts[at], np.searchsorted(at, words.first)), values)


def _windows(template: Template) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of windows with enough plain words, and where they begin."""
    hashes, at = hash_windows(template.words, WINDOW_WORDS)
    plain = np.concatenate(([0], np.cumsum(template.words.hashes > UNIT)))
    enough = plain[at + WINDOW_WORDS] - plain[at] >= LEAST_PLAIN
    return hashes[enough], at[enough]


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the template form and of the plain words, which hold what the
    placeholders for capitalised words lose: copies in other letter case."""
    for batch in batches:
        for part in text_chunks(batch, "text"):
            for plain in (False, True):
                template = templates(part.column("text"), plain)
                hashes, at = _windows(template)
                owner = np.searchsorted(template.words.first, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), part.column("id").take(pa.array(owner)),
                     pa.array((at - template.words.first[owner]).astype(np.int32)), pa.array(np.full(len(at), plain))],
                    ["window", "id", "at", "plain"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of the question that stands in the document with consistent values."""
    for batch in batches:
        shares = []
        for text, question, found in zip(batch.column("text"), batch.column("question"), batch.column("found"), strict=True):
            doc, item = (templates(pa.array([x.as_py()], pa.string())) for x in (text, question))
            wanted, held = _windows(item)[1], set()
            places = np.array([(x["diagonal"], x["place"]) for x in found.as_py()], dtype=np.int64)
            for diagonal in np.unique(places[:, 0]):
                own = places[places[:, 0] == diagonal, 1]
                own = own[(own + diagonal >= 0) & (own + diagonal + WINDOW_WORDS <= len(doc.values))]
                covered = np.unique(own[:, None] + np.arange(WINDOW_WORDS))
                slots = covered[item.words.hashes[covered] <= UNIT]
                # A name or number at either end may go on outside the question.
                slots = slots[(slots > 0) & (slots < len(item.values) - 1)]
                pairs = set(zip(item.values[slots].tolist(), doc.values[slots + diagonal].tolist(), strict=True))
                if len(pairs) == len({old for old, _ in pairs}):
                    held.update(own.tolist())
            shares.append(len(held) / max(1, len(wanted)))
        out = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(shares, pa.float64())], ["doc_id", "item_id", "share"])
        yield out.filter(pa.array(np.array(shares) >= LEAST_SHARE, pa.bool_()))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other values.

    ``benchmark`` has ``item_id`` and ``text``.  Words are compared without regard
    to punctuation and case.  Returns ``doc_id``, ``item_id`` and ``share``, the share
    of the question's windows found, at least :data:`LEAST_SHARE`; one row for each
    pair, none for clean documents.

    Questions of fewer than 8 template words, or with fewer than 4 plain words in
    every window, cannot be told from chance and are not looked for.  Null or
    empty texts match nothing, and rows without an id are left out.  Of rows
    that share an id, the largest share counts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("id IS NOT NULL")
    row = "window long, id long, at int, plain boolean"
    wanted = items.mapInArrow(_window_rows, row).select("window", "plain", F.col("id").alias("item_id"), F.col("at").alias("place")).distinct()
    small = wanted.count() <= BROADCAST_WINDOWS
    hits = texts.mapInArrow(_window_rows, row).join(F.broadcast(wanted) if small else wanted, ["window", "plain"])
    pairs = (hits.groupBy(F.col("id").alias("doc_id"), "item_id", "plain")
             .agg(F.collect_set(F.struct((F.col("at") - F.col("place")).alias("diagonal"), "place")).alias("found")))
    sizes = wanted.groupBy("item_id", "plain").agg(F.count_distinct("place").alias("windows"))
    share = F.size(F.array_distinct(F.transform("found", lambda x: x["place"]))) / F.col("windows")
    likely = materialize(pairs.join(sizes, ["item_id", "plain"]).withColumn("share", share).where(F.col("share") >= LEAST_SHARE).drop("windows"), "likely-leaks")
    with_texts = (likely.where("NOT plain").join(items.select(F.col("id").alias("item_id"), F.col("text").alias("question")), "item_id")
                  .join(texts.select(F.col("id").alias("doc_id"), "text"), "doc_id"))
    confirmed = with_texts.select("doc_id", "item_id", "found", "question", "text").mapInArrow(_confirm, "doc_id long, item_id long, share double")
    return (confirmed.unionByName(likely.where("plain").select("doc_id", "item_id", "share"))
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share")))
