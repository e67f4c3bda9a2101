"""Keywords against trending, and reports on a model, on made-up videos."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chartlake import jobs
from chartlake.plans.evaluation import model_report
from chartlake.functions.text import any_substring, any_whole_word
from chartlake.plans.keywords import keyword_flags, keyword_lift

VIDEOS = [("just in now  news", "Just IN,now!,,news", 1), ("we know just then in", "know", 0), ("now now now", None, 1), ("", "", 0)]


def lifts(spark, videos, keywords=None):
    frame = spark.createDataFrame(videos, "combined_text string, video_tags string, will_trend int")
    words = None if keywords is None else spark.createDataFrame([(k,) for k in keywords], "keyword string")
    return {r.keyword: tuple(r)[1:] for r in keyword_lift(frame, words).collect()}


def test_whole_words_and_phrases(spark):
    assert lifts(spark, VIDEOS) == {"just in": (1, 1, 1.0, 2.0), "now": (2, 2, 1.0, 2.0), "news": (1, 1, 1.0, 2.0), "know": (1, 0, 0.0, 0.0)}
    assert lifts(spark, VIDEOS, ["NOW", "now", "now news", "in", None, "?"]) == {"now": (2, 2, 1.0, 2.0), "now news": (0, 0, None, None), "in": (2, 1, 0.5, 1.0)}
    assert lifts(spark, [("a b", "a", 0)]) == {"a": (1, 0, 0.0, None)} and lifts(spark, []) == {}


def test_ten_thousand_keywords(spark):
    draw = random.Random(3)
    word = lambda: "w%d" % draw.randrange(3000)
    texts = [(" ".join(word() for _ in range(60)), "", i % 2) for i in range(200)]
    keywords = {" ".join(word() for _ in range(1 + i % 3)) for i in range(10000)}
    found = lifts(spark, texts, sorted(keywords))
    assert {k: v[:2] for k, v in found.items()} == {
        k: (sum(hits), sum(hits[1::2])) for k in keywords for hits in [[f" {k} " in f" {t} " for t, _, _ in texts]]}


def test_every_tag_in_use_is_found(spark, base):
    rows = jobs.keyword_lift(spark, base)
    assert rows.where("videos < 1 OR trend_rate IS NULL").count() == 0 and rows.count() == rows.select("keyword").distinct().count() > 100


def test_report_of_groups(spark):
    rows = [(0.1, 0, "IN", "10"), (0.5, 1, "IN", None), (0.5, 0, "US", "10"), (0.9, 1, "US", "20")]
    frame = spark.createDataFrame(rows, "final_probability double, will_trend int, country string, video_category_id string")
    report = {tuple(r)[:2]: tuple(r)[2:] for r in model_report(frame).collect()}
    assert report.pop(("all", "All")) == (4, 2, 0.5, pytest.approx(0.5), 0.875)
    assert report.pop(("country", "IN")) == (2, 1, 0.5, pytest.approx(0.3), 1.0)
    assert report.pop(("category", "10")) == (2, 0, 0.0, pytest.approx(0.3), None)
    assert {k: v[0] for k, v in report.items()} == {("confidence", "Low"): 1, ("confidence", "High"): 2, ("confidence", "Very high"): 1, ("country", "US"): 2, ("category", "20"): 1}
    assert model_report(frame.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("whole_word", [True, False])
def test_flags_of_long_lexicons(spark, whole_word):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randrange(1, 7)))
    texts = spark.createDataFrame([(i, " ".join(word() for _ in range(i % 25))) for i in range(150)] + [(150, "a  bb"), (151, "")], "id bigint, combined_text string")
    lexicon = {name: sorted({" ".join(word() + word() for _ in range(1 + i % 3 // 2)) for i in range(n)}) for name, n in (("few", 40), ("many", 10000))}
    lexicon["few"] += ["j a", " b"]
    words = spark.createDataFrame([(name, w) for name, ws in lexicon.items() for w in ws], "lexicon string, word string")
    test = any_whole_word if whole_word else any_substring
    few = {r.id for r in texts.where(test(F.col("combined_text"), lexicon["few"]) == 1).collect()}
    many = {r.id for r in texts.collect() if any((f" {w} " in f" {r.combined_text} ") if whole_word else w in r.combined_text for w in lexicon["many"])}
    assert {tuple(r) for r in keyword_flags(texts, words, "id", whole_word).collect()} == {(i, "few") for i in few} | {(i, "many") for i in many}
    assert few and many
