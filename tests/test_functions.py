"""Column functions on hand-built edge rows, checked against plain Python."""

from __future__ import annotations

import math
import random
import re
import string
import unicodedata

import pytest
from pyspark.sql import functions as F
from chartlake.functions import numeric as N
from chartlake.functions import text as X


def _py_clean_training(s):
    if s is None:
        return ""
    s = s.lower().translate(str.maketrans("", "", string.punctuation))
    return re.sub(r"\s+", " ", s).strip()


TEXTS = [
    None, "", "  Hello,   World!! ", "Ends NOW?! 2024", "snake_case and-dash",
    "ताज़ा खबर: आज!", "தமிழ் செய்தி", "Ünïcödé  ÉCOLE\t\ttab\nnew line", "😱 emoji 😱",
    "tabs nbsp em", "a,b,c", "Part 2 | - x",
]


def test_clean_training_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(X.clean_training("t")).collect()]
    assert got == [_py_clean_training(t) for t in TEXTS]
    for g in got:
        assert not any(ch in string.punctuation for ch in g)
        assert g == g.strip() and "  " not in g


def test_clean_serving_keeps_marks_and_underscore(spark):
    df = spark.createDataFrame([("ताज़ा खबर: आज!",), ("snake_case & co.",), (None,)], "t string")
    got = [r[0] for r in df.select(X.clean_serving("t")).collect()]
    assert got == ["ताज़ा खबर आज", "snake_case co", ""]


def test_keyword_matching_modes(spark):
    rows = [("i know",), ("this just in today",), ("just insane",), ("ताजा खबर",), ("",)]
    df = spark.createDataFrame(rows, "t string")
    words = ["now", "just in", "ताजा"]
    got = df.select(X.any_substring(F.col("t"), words).alias("s"),
                    X.any_whole_word(F.col("t"), words).alias("w")).collect()
    assert [(r.s, r.w) for r in got] == [(1, 0), (1, 1), (1, 0), (1, 1), (0, 0)]
    assert all(r.w <= r.s for r in got)


def test_overlap_and_signals(spark):
    rows = [("a a b", "a c", "Ends NOW?! 2024"), ("", "x", "title ५"), (None, None, None)]
    df = spark.createDataFrame(rows, "t string, d string, raw string")
    got = df.select(X.overlap_ratio(X.clean_training("t"), X.clean_training("d")).alias("o"),
                    X.has_digit("raw").alias("n"), X.has_char("raw", "?").alias("q"),
                    X.has_char("raw", "!").alias("e")).collect()
    assert [tuple(r) for r in got] == [(0.5, 1, 1, 1), (0.0, 1, 0, 0), (0.0, 0, 0, 0)]


def test_tags_become_separate_words(spark):
    df = spark.createDataFrame([("x y,z",)], "t string")
    assert df.select(X.clean_training(X.tags_as_words("t"))).first()[0] == "x y z"


def test_iso_durations(spark):
    texts = ["PT1H2M3S", "P1DT1S", "PT45S", "P0D", None, "P", "PT", "PT1.5S", "garbage", "P1DT19H42S"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(N.iso_duration_seconds("t")).collect()]
    assert got == [3723, 86401, 45, 0, None, None, None, None, None, 86400 + 19 * 3600 + 42]


def test_count_text(spark):
    texts = ["123", " 7 ", "", None, "12a", "1.5", "-3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(N.count_or_zero("t")).collect()]
    assert got == [123, 7, 0, 0, 0, 0, -3]


def test_buckets_and_legacy(spark):
    counts = [0, 200, 201, 1000, 1001, 5000, 5001, -1, None]
    df = spark.createDataFrame([(c, 600_000) for c in counts], "n bigint, s bigint")
    got = df.select(N.volume_bucket_training("n"), N.volume_bucket_serving("n"),
                    N.legacy_channel("n", "s")).collect()
    assert [r[0] for r in got] == [0, 0, 1, 1, 2, 2, 3, 0, 0]
    assert [r[1] for r in got] == [0, 1, 1, 2, 2, 3, 3, 0, 0]
    assert [r[2] for r in got] == [0, 0, 0, 0, 0, 0, 1, 0, 0]


def test_ratios_never_infinite(spark):
    df = spark.createDataFrame([(10, 0, 0), (10, None, 5), (None, 2, 2), (100, 4, 5)],
                               "v bigint, n bigint, s bigint")
    got = df.select(N.per_item("v", "n"), N.safe_ratio("v", "s"),
                    N.clip_upper(N.per_item("v", "n"), F.lit(20.0))).collect()
    assert [tuple(r) for r in got] == [(10.0, None, 10.0), (None, 2.0, None), (None, None, None),
                                       (25.0, 20.0, 20.0)]


def test_log1p_rules(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (float("nan"),), (None,), (9.0,)], "x double")
    got = [r[0] for r in df.select(N.log1p_nonneg("x")).collect()]
    assert got[0] == 0.0 and got[1] is None and got[2] is None and got[3] is None
    assert math.isclose(got[4], math.log(10.0))


_ALPHABET = (
    "abcXYZ019" + string.punctuation + " \t\n\r  　"
    + "ताज़ा खबर आज५" + "தமிழ்செய்தி" + "తాజా" + "খবর" + "éÜçñß" + "😱🔥" + "_"
)


def _random_texts(n=400, seed=13):
    rnd = random.Random(seed)
    return [None] + ["".join(rnd.choice(_ALPHABET) for _ in range(rnd.randint(0, 40))) for _ in range(n)]


def _py_clean_serving(s):
    if s is None:
        return ""
    kept = "".join(ch for ch in s.lower()
                   if unicodedata.category(ch)[0] in "LNM" or ch == "_" or ch.isspace())
    return re.sub(r"\s+", " ", kept).strip()


def test_cleaners_match_python_on_random_multiscript_text(spark):
    texts = _random_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", X.clean_training("t").alias("a"), X.clean_serving("t").alias("b")).orderBy("i").collect()
    for r in got:
        t = texts[r.i]
        assert r.a == _py_clean_training(t), (t, r.a)
        assert r.b == _py_clean_serving(t), (t, r.b)


def test_whole_words_equal_padded_search(spark):
    texts = ["", "now", "know how", "just in time", "a  b", " now", "adjust in", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for words in (["now"], ["just in"], ["now", "just in", "b"], [""], []):
        found = [r[0] for r in df.select(X.any_whole_word(F.col("t"), words)).collect()]
        assert found[:-1] == [int(any(f" {w} " in f" {t} " for w in words)) for t in texts[:-1]]
        assert found[-1] == (None if words else 0)
