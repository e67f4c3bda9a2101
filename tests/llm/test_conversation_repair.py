"""Repaired conversations against a search over all cheapest edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.llm import conversation_repair
from chartlake.llm.conversation_repair import repair_conversations, repaired_digests

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
FITS = re.compile(r"(s?(ua)+)?")


def brute_force(turns):
    """Report, letters and digest of one conversation, by search in order of cost and letters."""
    marks, seen = [], set()
    for _, role, text in turns:
        fault = ("blank" if not re.search(r"[^\x20\x09-\x0D]", text) else "duplicate" if (role, text) in seen
                 else "truncated" if text.rstrip(" \t\n\x0b\x0c\r")[-1] not in ".!?" else None)
        seen.add((role, text))
        marks.append((role, text, fault))
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, made = heapq.heappop(queue)
        initials = "".join(role[:1] for role, _ in made)
        if at == len(marks) and FITS.fullmatch(initials):
            break
        state = (at, initials[:1] if len(initials) == 1 else (bool(initials), initials[-1:]))
        if (state, audit) in done or not any(FITS.fullmatch(initials + rest) for rest in ("", "a", "ua")):
            continue
        done.add((state, audit))
        for role in ("user", "assistant"):
            if audit.count("I") < 4:
                heapq.heappush(queue, (cost + 5, audit + "I", at, (*made, (role, ""))))
        if at < len(marks):
            role, text, fault = marks[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, made))
            if fault in (None, "truncated"):
                more = 5 if fault else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*made, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, (*made, (other, text))))
    known = [turn for turn, *_ in turns if turn is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [sum(mark[2] == fault for mark in marks) for fault in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())


@pytest.fixture(scope="module")
def rows():
    """Made-up turns, many of them broken on purpose."""
    pick, out = random.Random(12), []
    for conv in range(150):
        for turn in range(pick.randrange(1, 7)):
            role = pick.choice(["user", "assistant", "system", "tool", None]) if pick.random() < 0.4 else ("user", "assistant")[turn % 2]
            text = pick.choice(["", " \n", None, "Yes.", "cut off", "Why?  ", f"Line {turn}!", f"Line {turn}.\nmore"])
            out += [(conv, pick.choice([turn, turn, turn, turn + 2, None]), role, text, "own")] * pick.choice([1, 1, 1, 2])
    return [*out, (None, 1, "user", "Hello.", None), (None, None, None, None, None)]


def want(rows):
    grouped = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        grouped[conv].append((turn, " " if role is None else role, " " if text is None else text))
    order = lambda x: (x[0] is not None, x[0] or 0, x[1], x[2])
    return {conv: brute_force(sorted(turns, key=order)) for conv, turns in grouped.items()}


def found(spark, rows):
    report, edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repaired_digests(edits).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return {r["conv_id"]: (*[r[n] for n in names], digests.get(r["conv_id"], hashlib.sha256().hexdigest())) for r in report.collect()}


def test_equals_search_over_all_edits(spark, rows):
    assert found(spark, rows) == want(rows)


def test_segments_of_one_conversation(spark, rows, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SEGMENT_TURNS", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert found(spark, rows) == want(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_long_conversation_and_no_turns(spark):
    assert found(spark, []) == {}
    turns = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.lit("Line "), "id", F.when(F.col("id") == 9_999, "").otherwise(".")).alias("text"))
    report, edits = repair_conversations(turns.where("turn != 5000"))
    row = report.first()
    assert (row["gaps"], row["truncated"], row["illegal"], row["cost"], len(row["audit"])) == (1, 1, 1, 6, 19_999)
    assert edits.groupBy("edit").count().count() == 2
