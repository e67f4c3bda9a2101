"""Corpus operators against plain Python on small rows that the tests build."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from chartlake.llm import (
    byte_bpe, chat_format, decontamination, fingerprints, licenses, line_dedup, near_duplicates, sharding, substring_dedup, toxicity)

SCHEMA = "doc_id long, text string, n_lines string, score string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared lines, nulls and repeated ids."""
    pick = random.Random(5)
    words = ["the", "of", "été", "Été", "sun", "Sun", "42", "a b", "x,", "river", "stone", "😀", "MIT", "license"]
    line = lambda n: " ".join(pick.choice(words) + str(pick.randrange(40)) for _ in range(n))
    texts = [line(pick.randrange(1, 90)) for _ in range(40)]
    shared = "  " + line(20) + "\t"
    texts += [texts[3], texts[3], texts[4] + " more", texts[5].replace("sun", "moon", 1), f"{shared}\nabc\n{shared}", f"x\n{shared.upper()}\n",
              "\n\n", "", None, "word", line(3000) + " " + texts[7], texts[7] + "\r\n" + line(30)]
    found = [(i, text, "own", None) for i, text in enumerate(texts)]
    return [*found, found[3], (9, "another text under a known id", None, None), (None, texts[3], None, None), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def got(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = []
    for i, text, *_ in rows:
        words = (text or "").translate(LOWER).encode().split()
        sets.append((i, set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()))
    group = {i: i for i, _ in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and (i == j or a and b and 100 * len(a & b) >= 80 * len(a | b)) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    want = Counter((i, len(s), group.get(i), i is None or group[i] == i) for i, s in sets)
    result = near_duplicates.near_duplicate_groups(docs, shingle_words=2)
    assert got(result, "doc_id", "n_shingles", "component_id", "kept") == want


def test_shared_lines(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    held = defaultdict(set)
    for i, text, *_ in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                held[key(line)].add(i)
    want = Counter()
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or len(held[key(x)]) < 2 or min(held[key(x)]) == i]
        want[(i, "\n".join(kept), len(lines), len(lines) - len(kept))] += 1
    result = line_dedup.drop_shared_lines(docs)
    assert got(result, "doc_id", "text", "n_lines", "n_dropped") == want
    assert result.columns == [*docs.columns, "n_dropped"]


def test_repeated_passages(docs, rows):
    first = {}
    split = [(i, (text or "").encode().split()) for i, text, *_ in rows]
    for i, words in split:
        for k in range(len(words) - 12 if i is not None else 0):
            first[tuple(words[k:k + 13])] = min(first.get(tuple(words[k:k + 13]), i), i)
    want = Counter()
    for i, words in split:
        gone = set()
        for k in range(len(words) - 12 if i is not None else 0):
            if first[tuple(words[k:k + 13])] < i:
                gone.update(range(k, k + 13))
        want[(i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(words), len(gone))] += 1
    assert got(substring_dedup.drop_repeated_passages(docs), "doc_id", "text", "n_words", "n_removed") == want
    assert sum(n for (*_, n), _ in want.items()) > 0


def test_bpe_matches_the_tokenizer_library(docs, rows):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter((i, tuple(plain.encode_ordinary(text or "")), (text or "").encode()) for i, text, *_ in rows)
    result = byte_bpe.encode(docs, ranks).withColumn("bytes", byte_bpe.decoder(ranks)("ids")).collect()
    assert Counter((r["doc_id"], tuple(r["ids"]), bytes(r["bytes"])) for r in result) == want


def test_licenses(spark):
    notice = next(iter(licenses.NOTICES))
    texts = ["Under the MIT-License, or CC BY; mit license", notice.replace("free of charge", "free of any charge").upper(), "mit", "", None]
    result = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(result[0])[1:] == (9, 3, 2, 7, "cc-by,mit", "cc-by,mit", 1.0)
    assert (result[1]["n_base"], result[1]["labels"], result[1]["first_word"]) == (0, "mit", None)
    assert 0.8 <= result[1]["score"] < 1
    assert [(r["n_words"], r["labels"], r["score"]) for r in result[2:]] == [(1, "", 0.0), (0, "", 0.0), (0, "", 0.0)]


def test_shards_are_even_and_hold_all_rows(spark, docs, rows):
    many = spark.range(2000).select("id", F.repeat(F.lit("é "), (F.col("id") % 50).cast("int")).alias("text"), (F.col("id") % 3).alias("kind"))
    result = sharding.kd_shards(many, 5, ["kind"], id_col="id").collect()
    weight, slots = Counter(), defaultdict(list)
    for r in result:
        weight[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(result) == 2000 and set(weight) == set(range(5))
    assert max(weight.values()) - min(weight.values()) < 0.08 * sum(weight.values()) / 5
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    odd = sharding.kd_shards(docs, 3, ["score", "n_lines"])
    assert got(odd, "doc_id", "size") == Counter((i, len((t or "").encode()) + 1) for i, t, *_ in rows)


def test_chat_examples_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "a <|end|>\n b"), (1, 1, "assistant", r"<\|user|> <|"), (1, 2, "assistant", ""), (1, 3, "user", None),
             (2, 0, "sys<|tem", "only"), (3, None, "assistant", "x"), (3, 5, None, "y"), (3, 5, None, "y")]
    examples = chat_format.expand_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).cache()
    read = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in examples.where("last").select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {c: [(r or "", t or "") for k, _, r, t in turns if k == c] for c in (1, 2, 3)}
    said = examples.where("loss_chars > 0").select("conv_id", chat_format.trainable_text(examples)).collect()
    assert sorted(map(tuple, said)) == [(1, r"<\|user|> <|"), (3, "x")]
    assert examples.groupBy("conv_id").count().orderBy("conv_id").collect() == [(1, 3), (2, 1), (3, 2)]
    examples.unpersist()


def test_fingerprints(spark):
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(words), " ".join(words[:2000]), " ".join(words[:30]), "", None, " ".join(words[:30]).upper()]
    marks = [r[1] for r in spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", fingerprints.fingerprint("text")).orderBy("i").collect()]
    assert abs(fingerprints.resemblance(marks[0], marks[1]) - 0.5) < 0.2
    assert fingerprints.containment(marks[1], marks[0]) > 0.7
    assert abs(fingerprints.distinct_shingles(marks[0]) / 3996 - 1) < 0.4
    assert fingerprints.distinct_shingles(marks[2]) == 26 and marks[2] == marks[5]
    assert marks[3] == marks[4] == "" and fingerprints.resemblance("", "") == 1 and fingerprints.resemblance("", marks[0]) == 0
    assert fingerprints.merge(marks[0], marks[1]) == marks[0]


def test_benchmark_leaks(spark):
    question = "a train leaves Paris with 120 people and 35 km later picks up 12 people before it comes to Paris again with all 120 people"
    moved = question.replace("Paris", "New York").replace("120", "77").replace("35 km", "9 miles").replace("12 ", "3 ")
    clash = moved.replace("77", "78", 1)
    other = "before it comes to the river again a stone falls slowly and nobody on the bank hears how deep it goes today"
    texts = [f"Before. {question}. After", f"so {moved} so", f"so {clash} so", other, "", None, question.upper()[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 7), (1, 7)]
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults mark the toxic texts.
    pick = random.Random(3)
    plain, bad = [f"word{i}" for i in range(300)], ["nasty", "nastier", "vileness", "vilest"]
    texts = [[pick.choice(plain) for _ in range(60)] + (pick.choices(bad, k=3) if i % 4 == 0 else []) for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)] + [(400, ""), (401, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(0, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(200, 400)) >= 196
    assert scores[400] == scores[401] < 0.7
    nothing = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).where("score = 0.5").count() == 402


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for result in (near_duplicates.near_duplicate_groups(empty), line_dedup.drop_shared_lines(empty), substring_dedup.drop_repeated_passages(empty),
                   byte_bpe.encode(empty, {b"a": 0}), licenses.find_licenses(empty), sharding.kd_shards(empty, 2, ["doc_id"])):
        assert result.count() == 0


def test_benchmark_copies_in_other_letter_case(spark):
    question = "when the old river leaves the valley how many of the small stones does Anna carry home"
    texts = [question, question.upper(), question.title(), question.lower(), f"x {question.upper()} Y", question.upper().replace("STONES", "SHIPS").replace("VALLEY", "TOWN")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, question)], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == [0, 1, 2, 3, 4]


def test_shards_with_numbers_that_are_not_finite(spark):
    rows = [(i, "x" * (i % 7), value) for i, value in enumerate([float("nan"), float("inf"), None, 1.0, 2.0, -5.0] * 20)]
    placed = sharding.kd_shards(spark.createDataFrame(rows, "doc_id long, text string, weight double"), 4, ["weight"])
    assert placed.count() == 120 and dict(placed.dtypes)["shard"] == "int"
