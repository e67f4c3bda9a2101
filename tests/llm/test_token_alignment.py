"""Aligned tokenizers against plain Python over every pair of tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from chartlake.llm import token_alignment
from chartlake.llm.token_alignment import align_tokenizers, read_tokenizers
from chartlake.session import local_path

SCHEMA = "doc_id long, text string, n_a string, groups string"
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(files):
    """Token ids and bytes of both sides, by their own libraries."""
    one, two = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def tokens(text):
        a = [(i, bytes(byte[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, two.id_to_piece(i)) for i in two.encode(text)]
        return a, [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]

    return tokens


def brute_force(texts, tokens):
    documents, held = [], Counter()
    for text in texts:
        sides = tokens(text) if text else ([], [])
        if any(b"".join(token for _, token in side) != f" {text}".encode() for side in sides):
            sides = [], []
        ends = []
        for side in sides:
            total = 0
            ends.append([total := total + len(token) for _, token in side])
        groups, begin = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])) if text and sides[0] else []:
            groups.append([[i for (i, _), e in zip(side, at) if begin < e <= end] for side, at in zip(sides, ends)])
            begin = end
        links = Counter((a, b) for one, two in groups for a in one for b in two)
        held.update(links.keys())
        documents.append((len(sides[0]), len(sides[1]), groups, links))
    highest = Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    for n_a, n_b, groups, links in documents:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (n_a, n_b, len(groups), sum(links.values()), written, sum(n for p, n in links.items() if held[p] == highest[p[0]]),
               sum(n * held[p] for p, n in links.items()))


def test_equals_all_pairs(spark, files, plain):
    pick = random.Random(8)
    # Made-up texts with other scripts, control strings and odd white space.
    parts = ["the ", "river", " unbelievable", "été", "नमस्ते", "😀", "\n\n", "\t", "  ", "<|endoftext|>", "<s>", "</s>", "12345", "▁", "ﬁ", "é", "\x00", "don't", "語"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 60))) for _ in range(120)]
    texts += ["plain words only, many of them"] * 5 + [None, "", " ", "a", " " * 3000 + "x", "the river " * 3000, "<s>", "﻿x"]
    rows = [(i, text, "own", None) for i, text in enumerate(texts)] + [(3, "a known id", None, None), (None, "no id", None, None)]
    result = align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3), read_tokenizers(*files))
    want = Counter((i, *found[:4], *found[4:]) for (i, *_), found in zip(rows, brute_force([row[1] for row in rows], plain), strict=True))
    assert Counter(map(tuple, result.select(*COLUMNS).collect())) == want
    assert sum(found[1] > 0 for found in want) > 40


def test_nothing_to_align(spark, files):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), read_tokenizers(*files)).collect() == []
    result = align_tokenizers(spark.createDataFrame([(1, None, None, None), (2, "", None, None)], SCHEMA), read_tokenizers(*files))
    assert sorted(map(tuple, result.select(*COLUMNS).collect())) == [(1, 0, 0, 0, 0, "", 0, 0), (2, 0, 0, 0, 0, "", 0, 0)]


def test_few_blocks_are_held_at_once(spark, files, monkeypatch):
    """However many blocks a task stores, none of its row groups holds more than a few."""
    groups, store = [], token_alignment.materialize

    def stored(df, name, **options):
        table = store(df, name, **options)
        if name == "aligned-blocks":
            found = [pq.ParquetFile(local_path(path)).metadata for path in table.inputFiles()]
            groups.extend(file.row_group(i).num_rows for file in found for i in range(file.num_row_groups))
        return table

    monkeypatch.setattr(token_alignment, "materialize", stored)
    conf = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(conf)
    spark.conf.set(conf, 1)  # a block for each text
    try:
        texts = spark.createDataFrame([(i, f"the river {i}", None, None) for i in range(50)], SCHEMA).coalesce(1)
        assert align_tokenizers(texts, read_tokenizers(*files)).count() == 50
    finally:
        spark.conf.set(conf, before)
    assert sum(groups) == 50 and max(groups) <= 16


def test_each_pair_is_numbered_once(files):
    """Texts that share an id pair share its entry, and a repeated token adds to one link."""
    sides = token_alignment._tokenizers(*read_tokenizers(*files))
    _, links = token_alignment.align_texts(["the river", None, "the the the river", "the river"], *sides)
    pairs = list(zip(links.a.tolist(), links.b.tolist(), strict=True))
    assert len(set(pairs)) == len(pairs) == 2 and links.held.tolist() == [3, 3]
    found = Counter((document, pair, n) for document, pair, n in zip(links.link_document.tolist(), links.link_pair.tolist(), links.links.tolist(), strict=True))
    the = next(pair for _, pair, n in found if n == 3)
    assert found == Counter({(0, 0, 1): 1, (0, 1, 1): 1, (3, 0, 1): 1, (3, 1, 1): 1, (2, the, 3): 1, (2, 1 - the, 1): 1})
