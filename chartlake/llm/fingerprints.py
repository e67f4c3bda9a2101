"""Fingerprints of texts: the smallest hashes of their word shingles.

The ``SIZE`` smallest hashes are a uniform sample of a text's distinct shingles,
the same in every text that holds them.  Fingerprints of parts can be merged
into the fingerprint of the whole, and two of them tell how alike the texts are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from chartlake.llm.words import WHITESPACE, byte_table, hash_words, shingle_sets, text_chunks

SIZE = 64
SHINGLE_WORDS = 5


def _read(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), dtype=">u8").astype(np.uint64)


def _write(hashes: np.ndarray) -> str:
    return hashes[:SIZE].astype(">u8").tobytes().hex()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The smallest hashes in hexadecimal, in order.

    Words are runs other than white space with A-Z lower-cased; a text of fewer
    words than a shingle is one shingle.  Null and empty texts give "".
    """
    table, out = byte_table(WHITESPACE, lower=True), []
    for part in text_chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        sets, bounds = shingle_sets(hash_words(part.column("text"), table), SHINGLE_WORDS)
        out += [_write(sets[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return pa.array(out, pa.string())


def merge(one: str, two: str) -> str:
    """Fingerprint of two parts together."""
    return _write(np.union1d(_read(one), _read(two)))


def distinct_shingles(mark: str) -> float:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    hashes = _read(mark)
    return float(len(hashes)) if len(hashes) < SIZE else (SIZE - 1) / (float(hashes[-1]) / 2.0**64)


def resemblance(one: str, two: str) -> float:
    """Estimated Jaccard similarity of two shingle sets; 1 for two empty ones."""
    a, b = _read(one), _read(two)
    union = np.union1d(a, b)[:SIZE]
    return float(np.isin(union, np.intersect1d(a, b)).mean()) if len(union) else 1.0


def containment(part: str, whole: str) -> float:
    """Estimated share of the first set's shingles that the second one holds."""
    alike = resemblance(part, whole)
    own = distinct_shingles(part)
    return min(1.0, alike * distinct_shingles(merge(part, whole)) / own) if own else 1.0


@F.arrow_udf(DoubleType())
def likeness(one: pa.Array, two: pa.Array) -> pa.Array:
    """:func:`resemblance` of two columns of fingerprints; null with a null."""
    return pa.array([resemblance(a, b) if a is not None and b is not None else None
                     for a, b in zip(one.to_pylist(), two.to_pylist(), strict=True)], pa.float64())
