"""Byte-level BPE encoding and decoding of a corpus.

Every pre-token (a match of the split pattern) keeps its position.  Equal
pre-tokens from the whole corpus meet in one task, which encodes each distinct
one once; the ids travel back and are put in order by position.  Documents are
handled in blocks: a block's occurrences of a word are one entry of packed
positions, so frequent words cost no more than a few bytes per occurrence.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from chartlake.llm.words import text_sizes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text whose words are gathered before they are shuffled.
BLOCK_BYTES = 8 << 20
#: Distinct words that a task remembers; beyond it starts over.
REMEMBERED_WORDS = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 and id on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers, each of their four bytes apart from the others."""
    import zstandard

    planes = np.ascontiguousarray(values, dtype="<u4").view(np.uint8).reshape(-1, 4).T
    parts = [zstandard.compress(plane.tobytes(), 9) for plane in planes]
    return np.array([len(part) for part in parts], dtype="<u4").tobytes() + b"".join(parts)


def _unpack(data: bytes) -> np.ndarray:
    import zstandard

    ends = 16 + np.cumsum(np.frombuffer(data[:16], dtype="<u4"))
    parts = [zstandard.decompress(data[a:b]) for a, b in zip([16, *ends[:-1]], ends, strict=True)]
    planes = np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in groups of about :data:`BLOCK_BYTES` of text."""
    held, size = [], 0
    for batch in batches:
        sizes, begin = text_sizes(batch.column("text")), 0
        for i, n in enumerate(sizes):
            size += int(n)
            if size >= BLOCK_BYTES:
                held.append(batch.slice(begin, i + 1 - begin))
                yield pa.Table.from_batches(held)
                held, size, begin = [], 0, i + 1
        if begin < batch.num_rows:
            held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


def _word_rows(pattern: str, buckets: int):
    """For each block and bucket of words: the words and where they stand."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        import zstandard

        find = regex.compile(pattern).findall
        for number, block in enumerate(_blocks(batches)):
            found, sizes = [], []
            for text in block.column("text"):
                own = find(text.as_py() or "")
                sizes.append(len(own))
                found.append(pa.array(own, pa.string()))
            coded = pa.chunked_array(found, pa.string()).combine_chunks().dictionary_encode()
            del found
            words = coded.dictionary
            codes = coded.indices.to_numpy()
            bucket = np.array([zlib.crc32(w) % buckets for w in words.cast(pa.binary()).to_pylist()], dtype=np.int64)
            # Frequent words first, else by alphabet: alike numbers and words pack well.
            alphabet = np.empty(len(words), dtype=np.int64)
            alphabet[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
            by_bucket = np.lexsort((alphabet, -np.bincount(codes, minlength=len(words)), bucket))
            rank = np.empty(len(words), dtype=np.int64)
            rank[by_bucket] = np.arange(len(words))
            codes = rank[codes]
            places = np.argsort(codes, kind="stable")
            counts = np.bincount(codes, minlength=len(words))
            steps = np.diff(places, prepend=0)
            starts = np.concatenate(([0], np.cumsum(counts)))
            steps[starts[:-1]] = places[starts[:-1]]
            cuts = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
            words = words.take(pa.array(by_bucket))
            rows = {"bucket": [], "block": [], "words": [], "counts": [], "steps": [], "doc_ids": [], "sizes": []}
            for b in range(buckets):
                if b and cuts[b] == cuts[b + 1]:
                    continue
                own = words.slice(cuts[b], cuts[b + 1] - cuts[b])
                rows["bucket"].append(b)
                rows["block"].append((TaskContext.get().partitionId() << 32) + number)
                rows["words"].append(zstandard.compress("\0".join(map(_quoted, own.to_pylist())).encode(), 3))
                rows["counts"].append(_pack(counts[cuts[b]:cuts[b + 1]]))
                rows["steps"].append(_pack(steps[starts[cuts[b]]:starts[cuts[b + 1]]]))
                rows["doc_ids"].append(None if b else block.column("doc_id").to_pylist())
                rows["sizes"].append(None if b else sizes)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("bucket", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()),
                ("steps", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]))

    return run


def _quoted(word: str) -> str:
    """A word without the character that separates words."""
    return word.replace("\1", "\1a").replace("\0", "\1b") if "\0" in word or "\1" in word else word


def _unquoted(word: str) -> str:
    return word.replace("\1b", "\0").replace("\1a", "\1") if "\1" in word else word


def _encode_rows(pattern: str, ranks):
    """Replace the words of each row by their token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        import zstandard

        encode = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}).encode_ordinary
        known: dict[str, list[int]] = {}
        for batch in batches:
            ids, sizes = [], []
            for packed, counts in zip(batch.column("words"), batch.column("counts"), strict=True):
                words = zstandard.decompress(packed.as_py()).decode().split("\0") if len(_unpack(counts.as_py())) else []
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                own = []
                for word in words:
                    tokens = known.get(word)
                    if tokens is None:
                        tokens = known[word] = encode(_unquoted(word))
                    own.append(tokens)
                sizes.append(_pack(np.fromiter(map(len, own), np.uint32, len(own))))
                ids.append(_pack(np.fromiter((t for tokens in own for t in tokens), np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), pa.array(ids, pa.binary()), pa.array(sizes, pa.binary()),
                 *(batch.column(c) for c in ("counts", "steps", "doc_ids", "sizes"))],
                ["block", "ids", "lengths", "counts", "steps", "doc_ids", "sizes"])

    return run


def _reassemble(table: pa.Table) -> pa.Table:
    """Token ids of a block's documents, in order of position."""
    parts = {c: table.column(c).to_pylist() for c in ("ids", "lengths", "counts", "steps", "doc_ids", "sizes")}
    first = next(i for i, x in enumerate(parts["sizes"]) if x is not None)
    doc_ids, sizes = parts["doc_ids"][first], np.array(parts["sizes"][first], dtype=np.int64)
    lengths = np.zeros(int(sizes.sum()), dtype=np.int64)
    placed = []
    for i in range(table.num_rows):
        counts, steps = _unpack(parts["counts"][i]).astype(np.int64), _unpack(parts["steps"][i]).astype(np.int64)
        if not len(counts):
            continue
        begins = np.cumsum(counts) - counts
        total = np.cumsum(steps)
        places = total - np.repeat(total[begins] - steps[begins], counts)
        own = _unpack(parts["lengths"][i]).astype(np.int64)
        lengths[places] = np.repeat(own, counts)
        placed.append((places, counts, own, _unpack(parts["ids"][i])))
    at = np.concatenate(([0], np.cumsum(lengths)))
    out = np.empty(at[-1], dtype=np.int32)
    for places, counts, own, ids in placed:
        source = np.repeat(np.cumsum(own) - own, counts)
        own = np.repeat(own, counts)
        for k in range(int(own.max())):
            more = own > k
            out[at[places[more]] + k] = ids[source[more] + k]
    bounds = at[np.concatenate(([0], np.cumsum(sizes)))]
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()),
                     "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(out))})


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, without special tokens.

    Returns ``doc_id`` and ``ids`` (array of int) for each row of ``docs``,
    repeated and null ids included; other columns are not read.  A null or
    empty text has no tokens.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    words = texts.mapInArrow(_word_rows(pattern, buckets), "bucket int, block long, words binary, counts binary, "
                             "steps binary, doc_ids array<long>, sizes array<long>")
    encoded = words.repartition(buckets, "bucket").mapInArrow(
        _encode_rows(pattern, shared), "block long, ids binary, lengths binary, counts binary, steps binary, "
        "doc_ids array<long>, sizes array<long>")
    return encoded.groupBy("block").applyInArrow(_reassemble, "doc_id long, ids array<int>")


def decoder(ranks: dict[bytes, int]):
    """Column function from token ids to the bytes they stand for.

    Every id is looked up in the table of token bytes; null gives null, an id
    without an entry fails.
    """
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        table = pa.array(tokens, pa.large_binary())
        joined = table.take(ids.flatten())
        _, offsets, data = joined.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[:len(joined) + 1]
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = at[np.concatenate(([0], ends))]
        data = memoryview(data) if data is not None else memoryview(b"")
        return pa.array([bytes(data[a:b]) if ok else None for a, b, ok in
                         zip(cuts[:-1], cuts[1:], ids.is_valid().to_pylist(), strict=True)], pa.binary())

    return decode


@F.arrow_udf(BinaryType())
def packed_ids(ids: pa.Array) -> pa.Array:
    """Token ids as little-endian unsigned 32-bit integers."""
    return pa.array([x.values.to_numpy().astype("<u4").tobytes() if x.is_valid else None for x in ids], pa.binary())
