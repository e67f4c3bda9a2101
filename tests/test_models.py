"""Learning parts against brute-force numpy versions on built rows."""

from __future__ import annotations

import math
import random
from types import SimpleNamespace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from chartlake.plans import models as M
from chartlake.schema import FEATURE_FRAME_COLUMNS, SIGNAL_COLUMNS


def _newton_logistic(X, y, w, l2):
    """Minimize sum(w * logloss) + l2/2 * |coef|^2 (intercept unpenalized)."""
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    pen = np.full(d + 1, l2)
    pen[-1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-A @ beta))
        g = A.T @ (w * (p - y)) + pen * beta
        H = (A * (w * p * (1 - p))[:, None]).T @ A + np.diag(pen)
        step = np.linalg.solve(H, g)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def _signal_rows(n=600, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        s = [int(rnd.random() < 0.3) for _ in SIGNAL_COLUMNS]
        s[5] = 0  # a constant signal: divisor 1
        logit = -0.5 + 1.2 * s[0] - 0.8 * s[1] + 0.6 * s[7]
        y = int(rnd.random() < 1 / (1 + math.exp(-logit)))
        rows.append((f"v{i}", y, float(y), *s))
    return rows


def test_signals_model_matches_newton(spark):
    rows = _signal_rows()
    df = spark.createDataFrame(rows, ["video_id", "will_trend", "label", *SIGNAL_COLUMNS])
    stats = M.signal_stats(df)
    model = M.fit_signals_model(df, stats)
    got = dict(M.signal_coefficients(model))
    S = np.array([r[3:] for r in rows], dtype=float)
    mean, std = S.mean(axis=0), S.std(axis=0)
    Z = (S - mean) / np.where(std == 0, 1.0, std)
    y = np.array([r[1] for r in rows], dtype=float)
    npos, nneg = y.sum(), len(y) - y.sum()
    w = np.where(y == 1, len(y) / (2 * npos), len(y) / (2 * nneg))
    beta = _newton_logistic(Z, y, w, 1.0)
    for i, c in enumerate(SIGNAL_COLUMNS):
        assert math.isclose(got[c], beta[i], rel_tol=1e-4, abs_tol=1e-7), (c, got[c], beta[i])
    assert math.isclose(got["intercept"], beta[-1], rel_tol=1e-4)


def test_platt_matches_newton(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        s = rnd.random()
        rows.append((f"v{i}", int(rnd.random() < s), s))
    df = spark.createDataFrame(rows, "video_id string, will_trend int, s double")
    a, b = M.fit_platt(df, "s")
    s = np.array([r[2] for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    npos, nneg = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (npos + 1) / (npos + 2), 1 / (nneg + 2))
    X = np.concatenate([s, s])[:, None]
    yy = np.concatenate([np.ones_like(s), np.zeros_like(s)])
    ww = np.concatenate([t, 1 - t])
    beta = _newton_logistic(X, yy, ww, 0.0)
    assert math.isclose(a, -beta[0], rel_tol=1e-4) and math.isclose(b, -beta[1], rel_tol=1e-4)


def test_roc_auc_counts_ties_half(spark):
    rnd = random.Random(4)
    rows = [(rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9, None]), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, will_trend int")
    got = M.roc_auc(df, "score").first()
    pos = [s for s, y in rows if y == 1 and s is not None]
    neg = [s for s, y in rows if y == 0 and s is not None]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert got.positives == len(pos) and got.negatives == len(neg)
    assert math.isclose(got.auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)
    empty = M.roc_auc(df.where("will_trend = 1"), "score").first()
    assert empty.auc is None


def test_split_is_stable_and_stratified(spark):
    rows = [(f"video-{i}", int(i % 5 == 0)) for i in range(5000)]
    df = spark.createDataFrame(rows, "video_id string, will_trend int")
    a = M.with_split(df.repartition(1)).orderBy("video_id").collect()
    b = M.with_split(df.repartition(9)).orderBy("video_id").collect()
    assert a == b
    parts = M.with_split(df).groupBy("will_trend").agg(F.avg((F.col("part") == "test").cast("double")).alias("s"),
                                                       F.count("*").alias("n")).collect()
    for r in parts:
        assert abs(r.s - 0.2) <= 3 * math.sqrt(0.16 / r.n)
    cal = M.with_calibration_split(df).groupBy("will_trend").agg(
        F.avg((F.col("part") == "calibration").cast("double")).alias("s"), F.count("*").alias("n")).collect()
    for r in cal:
        assert abs(r.s - 0.15) <= 3 * math.sqrt(0.1275 / r.n)


def test_class_weights_law(spark):
    df = spark.createDataFrame([(f"v{i}", int(i < 30)) for i in range(100)], "video_id string, will_trend int")
    got = M.class_weights(df).collect()
    assert math.isclose(sum(r.rows * r.weight for r in got), 100.0)
    assert {r.will_trend: r.weight for r in got} == {0: 100 / 140, 1: 100 / 60}


def test_text_vectors_depend_only_on_text(spark):
    rows = [("a", "same words here", "", "", ""), ("b", "same words here", "", "", ""), ("c", "", "", "", "")]
    df = spark.createDataFrame(rows, "video_id string, channel_title string, video_title string, "
                                     "video_description string, video_tags string") \
              .withColumn("video_category_id", F.lit("1"))
    got = {r.video_id: r.vector for r in M.text_vectors(df).collect()}
    assert got["a"] == got["b"] and len(got["a"]) == M.TEXT_FEATURES
    assert math.isclose(sum(x * x for x in got["a"]), 1.0, rel_tol=1e-5)
    assert sum(abs(x) for x in got["c"]) == 0.0


def test_factorization_is_tried_again(monkeypatch):
    """Stand-in errors of the JVM: only one that says it did not converge is worth a new try."""
    def fitting(kind: str, failures: int):
        tries = []

        def fit(_df):
            tries.append(kind)
            if len(tries) <= failures:
                raise Py4JJavaError("fit", SimpleNamespace(_target_id="o1", kind=kind))
            return "model"

        monkeypatch.setattr(M, "Pipeline", lambda stages: SimpleNamespace(fit=fit))
        return tries

    monkeypatch.setattr(M, "text_featurizer", list)
    tries = fitting("NotConvergedException", 2)
    assert M.fit_text_features(None) == "model" and len(tries) == 3
    for kind, failures, expected in (("NotConvergedException", 3, 3), ("OutOfMemoryError", 1, 1)):
        tries = fitting(kind, failures)
        with pytest.raises(Py4JJavaError):
            M.fit_text_features(None)
        assert len(tries) == expected


def test_symmetric_pca_equals_spark_pca(spark, tmp_path):
    rnd = np.random.default_rng(7)
    rows = rnd.normal(size=(300, 12)) * np.arange(1, 13)
    df = spark.createDataFrame([(i, Vectors.dense(row)) for i, row in enumerate(rows)], ["id", "x"])
    plain = PCA(inputCol="x", outputCol="y", k=4).fit(df)
    M.SymmetricPCA(inputCol="x", outputCol="y", k=4).fit(df).write().save(str(tmp_path / "model"))
    found = PCAModel.load(str(tmp_path / "model"))
    assert np.allclose(found.explainedVariance.toArray(), plain.explainedVariance.toArray())
    y, expected = (np.array([r["y"].toArray() for r in model.transform(df).orderBy("id").collect()]) for model in (found, plain))
    assert np.allclose(np.abs(y), np.abs(expected)) and y.shape == (300, 4)


def _frame_rows(spark, n=300):
    text = {"channel_title", "video_title", "video_description", "video_tags", "video_category_id", "country"}
    known = {"video_id": F.col("id").cast("string"), "will_trend": (F.col("id") % 4 == 0).cast("int"), "log_view_count": F.col("id") % 7}
    return spark.range(n).select(*[known.get(c, F.lit("x") if c in text else F.lit(1.0)).alias(c) for c in FEATURE_FRAME_COLUMNS])


def test_calibration_reads_stored_scores(spark, monkeypatch):
    """The steps of a calibration do not run the forest again."""
    rows = _frame_rows(spark)
    plans, fit = [], M.fit_platt

    def watched(scores, column):
        plans.append(scores._jdf.queryExecution().optimizedPlan().toString())
        return fit(scores, column)

    monkeypatch.setattr(M, "fit_platt", watched)
    assert len(M.fit_calibrated_forest(M.with_model_inputs(rows)).platt) == 2
    assert len(plans) == 2 and not any("UDF" in plan for plan in plans)


def test_forest_is_unpacked_once_per_core(spark):
    """More parts than cores do not mean more tasks that score, and change no score."""
    rows = M.with_model_inputs(_frame_rows(spark))
    small = RandomForestClassifier(featuresCol="numeric_vec", probabilityCol="forest_prob", rawPredictionCol="forest_raw",
                                   predictionCol="forest_pred", numTrees=3, seed=1)
    model = M.CalibratedForest(Pipeline(stages=[*M.forest_stages(), small]).fit(rows), [(-2.0, 1.0), (-3.0, 1.0)])
    few, many = (M.score_numeric(rows.repartition(parts), model).select("video_id", "numeric_score") for parts in (2, 40))
    assert few.rdd.getNumPartitions() == 2
    assert many.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(few.collect()) == sorted(many.collect()) and many.count() == 300


def test_signals_fit_reads_patterns_not_videos(spark, monkeypatch):
    stored, store = [], M.materialize

    def watched(rows, name, **options):
        stored.append(store(rows, name, **options))
        return stored[-1]

    monkeypatch.setattr(M, "materialize", watched)
    df = spark.createDataFrame(_signal_rows(), ["video_id", "will_trend", "label", *SIGNAL_COLUMNS])
    M.fit_signals_model(df, M.signal_stats(df))
    assert stored[0].count() == df.select("label", *SIGNAL_COLUMNS).distinct().count() < df.count()


def test_text_model_from_hashed_words_is_the_same(spark):
    words = ["music", "live", "news", "match", "song", "video"]
    rows = [(f"v{i}", f"{words[i % 6]} {words[i % 5]} {words[i * 7 % 4]}", i % 6 % 2, float(i % 6 % 2)) for i in range(120)]
    df = spark.createDataFrame(rows, "video_id string, combined_text string, will_trend int, label double")
    hashed = M.with_hashed_words(df)
    plain, given = M.fit_text_model(df), M.fit_text_model(hashed.drop("combined_text"))
    scores = [{r["video_id"]: r["text_score"] for r in M.score_text(rows, model).collect()} for rows, model in ((df, plain), (df, given), (hashed, given))]
    assert all(math.isclose(score, other[key], abs_tol=1e-4) for other in scores[1:] for key, score in scores[0].items())
