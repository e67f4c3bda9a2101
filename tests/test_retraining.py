"""Shuffled columns, feature importance, stacking folds, retraining and promotion.

Stand-in models make expected values exact; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from chartlake.operators.shuffling import dealt_anew, numbered
from chartlake.plans import importance, models
from chartlake.schema import FEATURE_FRAME_COLUMNS


def test_numbers_have_no_gap(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("series"), F.hash("id").alias("key"), "id").repartition(7)
    found = numbered(rows, "series", ["key", "id"]).collect()
    for series in range(3):
        own = sorted((r["key"], r["id"], r["position"]) for r in found if r["series"] == series)
        assert [position for *_, position in own] == list(range(1, 1001))


def test_each_value_is_dealt_once(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("video_id"), F.when(F.col("id") % 10 > 0, F.col("id") / 7).alias("a"), (F.col("id") % 4).alias("b"))
    found = dealt_anew(rows.repartition(5), "video_id", ["a", "b"], 1).collect()
    before = {r["video_id"]: (str(r["a"]) if r["a"] is not None else None, str(r["b"])) for r in rows.collect()}
    for i, name in enumerate("ab"):
        dealt = {r["video_id"]: r["value"] for r in found if r["series"] == name}
        assert len(dealt) == 1000 and Counter(dealt.values()) == Counter(v[i] for v in before.values())
        assert sum(dealt[k] == v[i] for k, v in before.items()) < 400
    again = dealt_anew(rows.repartition(2), "video_id", ["a", "b"], 1)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found))
    assert Counter(map(tuple, dealt_anew(rows, "video_id", ["a", "b"], 2).collect())) != Counter(map(tuple, found))


def frame(spark, n=400):
    """Feature rows whose label follows ``log_view_count``."""
    names = {"video_id": F.col("id").cast("string"), "will_trend": (F.col("id") % 4 == 0).cast("int"), "log_view_count": (F.col("id") % 4 == 0).cast("double") + F.rand(3)}
    text = {"channel_title", "video_title", "video_description", "video_tags", "video_category_id", "country"}
    return spark.range(n).select("id", *[names.get(c, F.lit("x") if c in text else F.lit(1.0)).alias(c) for c in FEATURE_FRAME_COLUMNS])


def test_only_inputs_that_are_read_matter(spark, monkeypatch):
    monkeypatch.setattr(importance, "score_all", lambda df, bundle: df.withColumn("final_probability", F.col("log_view_count") / 3))
    report = {r["feature"]: r for r in importance.feature_importance(frame(spark), None).collect()}
    assert len(report) == 22 and report["log_view_count"]["test_auc"] == 1.0
    assert 0.3 < report.pop("log_view_count")["importance"] < 0.7
    assert {r["importance"] for r in report.values()} == {0.0}
    one_class = importance.feature_importance(frame(spark).where("will_trend = 0"), None).collect()
    assert len(one_class) == 22 and {(r["test_auc"], r["importance"]) for r in one_class} == {(None, None)}


def test_no_row_is_scored_by_a_model_that_saw_it(spark, monkeypatch):
    monkeypatch.setattr(models, "fit_base_models", lambda rows: {r["video_id"] for r in rows.select("video_id").collect()})
    seen = []

    def score(rows, fitted):
        own = {r["video_id"] for r in rows.select("video_id").collect()}
        seen.append((own, fitted))
        return rows.withColumns({c: F.rand(5) for c in models.SCORE_COLUMNS})

    monkeypatch.setattr(models, "score_base", score)
    data = models.with_model_inputs(frame(spark))
    bundle, oof = models.fit_stacked(data, (1.0, 1.0), folds=3)
    assert len(seen) == 3 and all(own and not own & fitted and len(own | fitted) == 400 for own, fitted in seen)
    assert set.union(*[own for own, _ in seen]) == bundle.base and oof.count() == bundle.train_rows == 400


def test_a_base_model_scores_only_what_changes_for_it(spark, monkeypatch):
    scored = {}

    def counting(name):
        def score(rows, *_model):
            scored[name] = scored.get(name, 0) + rows.count()
            return rows.withColumn(name, F.coalesce(F.col("log_view_count"), F.lit(0.0)) / 3)
        return score

    for function, name in (("score_text", "text_score"), ("score_numeric", "numeric_score"), ("score_signals", "psychology_score")):
        monkeypatch.setattr(models, function, counting(name))
    bundle = models.Bundle(models.BaseModels(None, None, None, {}), [1.0, 1.0, 1.0, 0.0], (1.0, 1.0), {}, 0)
    assert len(importance.feature_importance(frame(spark, 40), bundle).collect()) == 22
    assert scored == {name: 40 * (1 + len(inputs)) for name, inputs in models.SCORE_INPUTS.items()}


def test_texts_are_split_into_words_once_for_all_fits(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(models, "fit_base_models", lambda rows: seen.append(rows.columns))
    monkeypatch.setattr(models, "score_base", lambda rows, _fitted: rows.withColumns({c: F.rand(5) for c in models.SCORE_COLUMNS}))
    models.fit_stacked(models.with_model_inputs(frame(spark)), (1.0, 1.0))
    assert len(seen) == 3 and all("text_tf" in columns and "combined_text" not in columns for columns in seen)
