"""Alignment of two tokenizers over whole texts.

The token ends that two tokenizers share cut a text into groups; each token of one
is linked to every token of the other in its group.  A link is the stronger, the
more documents of the corpus hold it, which tells how ids of one vocabulary
translate into the other.

Inside tasks everything is flat arrays over a block of documents: token ids with the
index of their document, byte ends by cumulative sums, groups between the ends that
both sides share, and partial counts of id pairs by sorting.  Spark adds up the
partial counts.  Each block asks for the counts of its distinct pairs
only, so that no row for each link is shuffled.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.words import text_chunks
from chartlake.session import materialize, temporary_tables

#: How the byte-level vocabulary's tokenizer cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The faster library cannot take longer runs of white space.
_LONG_SPACE = re.compile(r"\s{1000}")

#: Blocks of documents that a task holds at once; each has tens of thousands of links.
_BLOCKS_AT_ONCE = 16

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
_BLOCK = f"""documents array<struct<{_DOCUMENT}>>, a array<int>, b array<int>, held array<int>,
 link_document array<int>, link_pair array<int>, links array<long>"""


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, content: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        byte = _byte_characters()
        vocabulary = json.loads(content)["model"]["vocab"]
        tokens = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self._other = Tokenizer.from_str(content.decode())
        self._other.encode_special_tokens = True
        self.bytes = _by_id(tokens)

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """Token ids; strings of special tokens are plain text."""
        return [self._other.encode(text, add_special_tokens=False).ids if _LONG_SPACE.search(text) else self._fast.encode_ordinary(text)
                for text in texts]


class PieceTokenizer:
    """A sentencepiece model with byte fallback; it puts a space before a text."""

    def __init__(self, content: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes = pa.array([bytes([int(piece[3:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                               for i, piece in enumerate(pieces)], pa.large_binary())

    def __call__(self, texts: list[str]) -> list[list[int]]:
        """Token ids of the texts, each without its first character, a space."""
        return self._model.encode([text[1:] for text in texts], num_threads=1) if texts else []


def _by_id(tokens: dict[bytes, int]) -> pa.Array:
    known = {i: token for token, i in tokens.items()}
    return pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())


@functools.lru_cache(maxsize=1)
def _tokenizers(a: bytes, b: bytes) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    """Built once in each Python worker."""
    return ByteLevelTokenizer(a), PieceTokenizer(b)


class Tokens(NamedTuple):
    """Tokens of several texts, one text after the other: ids, the index of each token's
    text, and its length in bytes."""

    ids: np.ndarray
    text: np.ndarray
    length: np.ndarray


class Links(NamedTuple):
    """Distinct id pairs with the number of texts that hold each, and for each text and
    pair in it (an index into the pairs) the number of links."""

    a: np.ndarray
    b: np.ndarray
    held: np.ndarray
    link_document: np.ndarray
    link_pair: np.ndarray
    links: np.ndarray


def _tokens(ids: list[list[int]], token_bytes: pa.Array, texts: list[bytes]) -> tuple[Tokens, np.ndarray]:
    """The tokens, and for each text whether its tokens' bytes are the text."""
    lists = pa.array(ids, pa.list_(pa.int32()))
    flat = pc.list_flatten(lists)
    joined = token_bytes.take(flat)
    length = pc.binary_length(joined).to_numpy().astype(np.int64)
    edges = np.concatenate(([0], np.cumsum(length)))[lists.offsets.to_numpy()]
    data = memoryview(joined.buffers()[2] or b"")
    same = np.array([bytes(data[a:b]) == text for a, b, text in zip(edges[:-1], edges[1:], texts, strict=True)], dtype=bool)
    return Tokens(flat.to_numpy(), pc.list_parent_indices(lists).to_numpy(), length), same


def _token_groups(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Number the groups that end where tokens of both sides end."""
    closes = np.isin(ends, others)
    return np.cumsum(closes) - closes


def _group_texts(ids: np.ndarray, group: np.ndarray, groups: int) -> pa.Array:
    """Comma-joined ids of each group."""
    offsets = np.searchsorted(group, np.arange(groups + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(ids).cast(pa.string())), ",")


def _ids_of_groups(ids: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids (below ``size``) of each group: the group, the id and how often it occurs there."""
    found, times = np.unique(group * size + ids, return_counts=True)
    return found // size, found % size, times


def _link(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], sizes: tuple[int, int], owner: np.ndarray, texts: int) -> Links:
    """Link the ids of both sides (each with its group) within groups; ``owner`` is each group's text."""
    (group, id_a, times_a), (group_b, id_b, times_b) = (_ids_of_groups(*side, size) for side, size in zip((a, b), sizes, strict=True))
    first = np.searchsorted(group_b, np.arange(len(owner) + 1))
    partners = np.diff(first)[group]
    one = np.repeat(np.arange(len(group)), partners)
    other = np.arange(len(one)) + np.repeat(first[group] - np.cumsum(partners) + partners, partners)
    key = (id_a[one] * sizes[1] + id_b[other]) * texts + owner[group[one]]
    order = np.argsort(key)
    key = key[order]
    begins = np.flatnonzero(np.diff(key, prepend=-1))
    links = np.add.reduceat((times_a[one] * times_b[other])[order], begins) if len(key) else key
    pair, document = key[begins] // texts, key[begins] % texts
    is_new = np.diff(pair, prepend=-1) != 0
    pairs = pair[is_new]
    held = np.diff(np.flatnonzero(is_new), append=len(pair))
    return Links(*(x.astype(np.int32) for x in (pairs // sizes[1], pairs % sizes[1], held, document, np.cumsum(is_new) - 1)), links)


def align_texts(texts: list[str | None], a: ByteLevelTokenizer, b: PieceTokenizer) -> tuple[dict[str, np.ndarray | pa.Array], Links]:
    """Counts and groups of every text, and the links of its id pairs."""
    used = np.array([i for i, text in enumerate(texts) if text], dtype=np.int64)
    spaced = [f" {texts[i]}" for i in used]
    raw = [text.encode() for text in spaced]
    (side_a, same_a), (side_b, same_b) = (_tokens(side(spaced), side.bytes, raw) for side in (a, b))
    whole = same_a & same_b
    side_a, side_b = (Tokens(*(column[whole[side.text]] for column in side)) for side in (side_a, side_b))
    # Both sides now cover the same bytes, so their ends can be counted through all texts.
    end_a, end_b = np.cumsum(side_a.length), np.cumsum(side_b.length)
    group_a, group_b = _token_groups(end_a, end_b), _token_groups(end_b, end_a)
    groups = int(group_a[-1]) + 1 if len(group_a) else 0
    owner = used[side_a.text[np.searchsorted(group_a, np.arange(groups))]]

    counts = {"n_a": np.bincount(used[side_a.text], minlength=len(texts)), "n_b": np.bincount(used[side_b.text], minlength=len(texts)),
              "n_groups": np.bincount(owner, minlength=len(texts)), "n_links": np.zeros(len(texts), dtype=np.int64)}
    np.add.at(counts["n_links"], owner, np.bincount(group_a, minlength=groups) * np.bincount(group_b, minlength=groups))
    both = pc.binary_join_element_wise(_group_texts(side_a.ids, group_a, groups), _group_texts(side_b.ids, group_b, groups), "|")
    edges = np.concatenate(([0], np.cumsum(counts["n_groups"]))).astype(np.int32)
    links = _link((side_a.ids, group_a), (side_b.ids, group_b), (len(a.bytes), len(b.bytes)), owner, len(texts))
    return {**counts, "groups": pc.binary_join(pa.ListArray.from_arrays(edges, both), ";")}, links


def _align(shared):
    """One row for each block of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(*shared.value)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                found, links = align_texts(part.column("text").to_pylist(), a, b)
                documents = pa.StructArray.from_arrays([part.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])
                cells = {"documents": documents, **{name: pa.array(cell) for name, cell in links._asdict().items()}}
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(cell)], pa.int32()), cell) for cell in cells.values()], list(cells))

    return run


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the corpus-wide counts of each document's links."""
    for batch in batches:
        for i in range(batch.num_rows):
            cell = {name: batch.column(name)[i].values for name in batch.schema.names}
            documents = pa.RecordBatch.from_struct_array(cell["documents"])
            owner, links = cell["link_document"].to_numpy(), cell["links"].to_numpy()
            sums = np.zeros((2, documents.num_rows), dtype=np.int64)
            if len(links):
                pair = cell["link_pair"].to_numpy()
                np.add.at(sums[0], owner, links * cell["best"].to_numpy()[pair])
                np.add.at(sums[1], owner, links * cell["counts"].to_numpy()[pair])
            yield pa.RecordBatch.from_arrays([*documents.columns, *map(pa.array, sums)], [*documents.schema.names, "n_best", "count_sum"])


def read_tokenizers(byte_level: str, pieces: str) -> tuple[bytes, bytes]:
    """Contents of a byte-level tokenizer's JSON file and of a sentencepiece model."""
    with open(byte_level, "rb") as one, open(pieces, "rb") as two:
        return one.read(), two.read()


def align_tokenizers(docs: DataFrame, tokenizers: tuple[bytes, bytes], id_col: str = "doc_id", text_col: str = "text",
                     groups: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Align both tokenizers over every text.

    Returns one row per row of ``docs``: ``doc_id``, ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``, ``groups`` as ``a1,a2|b1;a3|b2,b3`` (ids in order),
    ``n_best`` links whose id pair is held by most documents among all pairs of
    its first id, and ``count_sum``, the documents that hold each link's id pair,
    added up.  ``groups`` may name a shorter form to keep, such as a digest.

    A null or empty text, and one that a tokenizer does not give back byte for
    byte, has no tokens: its counts are 0 and its groups are empty.  Rows that
    share an id count as documents of their own.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    short = F.transform("documents", lambda x: x.withField("groups", F.when(x["groups"] == "", "").otherwise(groups(x["groups"]))))
    with temporary_tables(docs.sparkSession):
        blocks = materialize(texts.mapInArrow(_align(shared), _BLOCK).withColumns({"documents": short, "block": F.monotonically_increasing_id()}),
                             "aligned-blocks", group_rows=_BLOCKS_AT_ONCE)
        pairs = blocks.select("block", F.posexplode(F.arrays_zip("a", "b", "held")).alias("pair", "x")).select("block", "pair", "x.a", "x.b", "x.held")
        counts = materialize(pairs.groupBy("a", "b").agg(F.sum("held").alias("count")), "pair-counts")
        # At most one row for each id of the vocabulary.
        highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
        known = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
        answers = (pairs.join(known, ["a", "b"]).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("x"))
                   .select("block", F.col("x.count").alias("counts"), F.col("x.best").alias("best")))
        answered = blocks.drop("a", "b", "held").join(answers, "block", "left").drop("block")
        answered = answered.withColumns({"counts": F.coalesce("counts", F.array().cast("array<long>")), "best": F.coalesce("best", F.array().cast("array<int>"))})
        return materialize(answered.mapInArrow(_weigh, f"{_DOCUMENT}, n_best long, count_sum long"), "aligned-texts", keep=True)
