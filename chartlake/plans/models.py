"""The stacked trending classifier: split, base models, meta model, bundle.

Three base models each give a probability that a video trends:

* text: learned low-rank vectors of the combined text's words into a
  class-balanced logistic regression;
* numeric: a class-balanced random forest over log features, buckets and
  one-hot category/country, calibrated by Platt scaling (a sigmoid of the
  forest score fitted on two folds of a held-out calibration part, averaged);
* signals ("psychology"): the eight binary signals standardized with
  population statistics into a class-balanced logistic regression.

A meta logistic regression combines the three scores; it is fitted on
out-of-fold scores so that it never sees a score from a model trained on the
same row.  Logistic regressions use ``regParam = 1 / sum(weights)``, which is
the summed-loss objective ``sum(w * logloss) + |coef|^2 / 2``.

Splits are row-local: a row's part comes from a hash of its video id and a
fixed salt, so the same input gives the same parts whatever the partitioning.
All fitting is Spark ML; the saved bundle is Spark ML models plus one small
parameter table.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.common import _py2java
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (IDF, PCA, HashingTF, Normalizer, OneHotEncoder, RegexTokenizer,
                                StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import text as X
from chartlake.schema import NUMERIC_FEATURES, SIGNAL_COLUMNS
from chartlake.session import materialize

TEST_SALT = "test-split"
CALIBRATION_SALT = "calibration-split"
CALIBRATION_FOLD_SALT = "calibration-fold"
STACK_FOLD_SALT = "stack-fold"
TEST_SHARE = 0.2
CALIBRATION_SHARE = 0.15

#: Hashed words, and the learned directions that a text vector keeps of them.
HASHED_WORDS = 1 << 11
TEXT_FEATURES = 100

FOREST_PARAMS = dict(numTrees=120, maxDepth=15, minInstancesPerNode=5,
                     featureSubsetStrategy="sqrt", seed=42)

#: How the forest is grown (not what it learns): node ids are cached between
#: levels (and checkpointed every 10 levels) instead of re-sending every tree,
#: and more nodes are split per pass over the data.
FOREST_EXECUTION = dict(maxMemoryInMB=1024, cacheNodeIds=True, checkpointInterval=10)

#: Iterations that the text model may take; it stops earlier once the loss no
#: longer changes.
MAX_ITER = 1000


# ------------------------------------------------------------------ splits

def hash_unit(key: Column | str, salt: str) -> Column:
    """A stable position in [0, 1) from a key and a salt (first 52 bits of
    the MD5 of 'salt:key')."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(1 << 52))


def with_split(frame: DataFrame) -> DataFrame:
    """Add ``part``: 'test' for about 20% of rows, else 'train'."""
    return frame.withColumn(
        "part", F.when(hash_unit("video_id", TEST_SALT) < TEST_SHARE, "test").otherwise("train"))


def with_calibration_split(train: DataFrame) -> DataFrame:
    """Add ``part``: 'calibration' for about 15% of training rows, else 'fit'."""
    return train.withColumn(
        "part", F.when(hash_unit("video_id", CALIBRATION_SALT) < CALIBRATION_SHARE, "calibration")
        .otherwise("fit"))


def class_counts(df: DataFrame, label: str = "will_trend") -> tuple[int, int]:
    """(negatives, positives) of a labelled frame (one small aggregate)."""
    row = df.agg(F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("neg"),
                 F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos")).first()
    return int(row["neg"] or 0), int(row["pos"] or 0)


def with_class_weights(df: DataFrame, counts: tuple[int, int], label: str = "will_trend") -> DataFrame:
    """Balanced weights n / (2 * n_class) as ``class_weight``."""
    neg, pos = counts
    n = neg + pos
    w_pos = n / (2.0 * pos) if pos else 0.0
    w_neg = n / (2.0 * neg) if neg else 0.0
    return df.withColumn("class_weight", F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)))


def class_weights(train: DataFrame) -> DataFrame:
    """Rows and balanced weight per class (computed as a Spark aggregate)."""
    counts = train.groupBy("will_trend").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select("will_trend", "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight")) \
                 .orderBy("will_trend")


# ------------------------------------------------------------------ inputs

_TEXTS = ["channel_title", "video_title", "video_description", "video_tags"]
_FOREST_NUMBERS = [*NUMERIC_FEATURES, "legacy_channel", "video_volume_bucket"]

#: The feature columns that each base score depends on.
SCORE_INPUTS = {"text_score": _TEXTS, "numeric_score": [*_FOREST_NUMBERS, "video_category_id", "country"],
                "psychology_score": SIGNAL_COLUMNS}


def with_model_inputs(frame: DataFrame) -> DataFrame:
    """Combined text, double label and string category for the models."""
    text = X.combined_text(F.coalesce("channel_title", F.lit("")), F.coalesce("video_title", F.lit("")),
                           F.coalesce("video_description", F.lit("")), F.coalesce("video_tags", F.lit("")))
    out = frame.withColumn("combined_text", text) \
               .withColumn("video_category_id", F.col("video_category_id").cast("string"))
    if "will_trend" in frame.columns:
        out = out.withColumn("label", F.col("will_trend").cast("double"))
    return out


def _positive(prob_col: str) -> Column:
    return vector_to_array(F.col(prob_col))[1]


def _lr(features: str, prefix: str, reg: float, weight: str | None, max_iter: int = 200,
        tol: float = 1e-9) -> LogisticRegression:
    lr = LogisticRegression(featuresCol=features, labelCol="label", regParam=reg, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
                            probabilityCol=f"{prefix}_prob", rawPredictionCol=f"{prefix}_raw",
                            predictionCol=f"{prefix}_pred")
    if weight:
        lr.setWeightCol(weight)
    return lr


def _drop_outputs(df: DataFrame, prefix: str) -> DataFrame:
    return df.drop(f"{prefix}_prob", f"{prefix}_raw", f"{prefix}_pred")


# ------------------------------------------------------------------ text

class SymmetricPCA(PCA):
    """Spark ML's PCA, with the directions taken from a symmetric eigenvalue solver.

    Spark sums the covariance matrix over all rows as before.  PCA then runs a general
    singular value decomposition in the JVM, which takes half a minute for 2,048 columns
    and doesn't always converge; the symmetric solver takes seconds."""

    def _fit_java(self, dataset: DataFrame):
        column = self.getInputCol()
        rows = dataset.select(column).persist()  # read for the means, then for the products
        try:
            covariance = RowMatrix(MLUtils.convertVectorColumnsFromML(rows, column)).computeCovariance().toArray()
        finally:
            rows.unpersist()
        variances, directions = np.linalg.eigh(covariance)
        strongest = np.argsort(-variances, kind="stable")[:self.getK()]
        shares = np.maximum(variances, 0.0) / (np.maximum(variances, 0.0).sum() or 1.0)
        context = dataset.sparkSession.sparkContext
        return context._jvm.org.apache.spark.ml.feature.PCAModel(
            self.uid, _py2java(context, DenseMatrix(len(variances), len(strongest), directions[:, strongest].ravel(order="F"))),
            _py2java(context, Vectors.dense(shares[strongest])))


def word_hashing() -> list:
    """The steps from combined text to hashed words; they learn nothing."""
    return [
        RegexTokenizer(inputCol="combined_text", outputCol="text_tokens", pattern=" ", gaps=True,
                       toLowercase=False, minTokenLength=1),
        HashingTF(inputCol="text_tokens", outputCol="text_tf", numFeatures=HASHED_WORDS, binary=True),
    ]


def with_hashed_words(rows: DataFrame) -> DataFrame:
    """Add the hashed words of the combined text, so that several text models can read them."""
    return PipelineModel(word_hashing()).transform(rows).drop("text_tokens")


def text_featurizer() -> list:
    """Words of the combined text -> hashed, weighted by rarity -> the directions in
    which texts of the training rows differ most (a low-rank factorization of the
    weighted words) -> unit length.  Words that occur together become alike.

    The factorization sums one matrix of ``HASHED_WORDS`` squared over all rows, so what
    leaves a task does not grow with the data."""
    return [
        *word_hashing(),
        IDF(inputCol="text_tf", outputCol="text_idf", minDocFreq=2),
        Normalizer(inputCol="text_idf", outputCol="text_weights", p=2.0),
        SymmetricPCA(inputCol="text_weights", outputCol="text_directions", k=TEXT_FEATURES),
        Normalizer(inputCol="text_directions", outputCol="text_vec", p=2.0),
    ]


def fit_text_features(df: DataFrame, attempts: int = 3, hashed: bool = False) -> PipelineModel:
    """Fit :func:`text_featurizer`, without its first steps where the words are ``hashed``.  Where one of the JVM's matrix routines doesn't
    converge, which depends on the last digits of the sums over all rows, it is tried again."""
    for left in reversed(range(attempts)):
        try:
            return Pipeline(stages=text_featurizer()[len(word_hashing()) if hashed else 0:]).fit(df)
        except Py4JJavaError as error:
            if not left or "NotConverged" not in str(error.java_exception):
                raise


_TEXT_STEPS = ["text_tokens", "text_tf", "text_idf", "text_weights", "text_directions", "text_vec"]


def text_vectors(frame: DataFrame) -> DataFrame:
    """Vector of each row's combined text, learned from all rows; equal texts have
    equal vectors and a text of unknown words has zeros."""
    df = with_model_inputs(frame)
    return fit_text_features(df).transform(df).select("video_id", vector_to_array("text_vec", "float32").alias("vector"))


def fit_text_model(train: DataFrame) -> PipelineModel:
    """Class-balanced logistic model on the learned text vectors.

    Rows that come :func:`with_hashed_words` are not split into words again."""
    counts = class_counts(train)
    data = with_class_weights(train, counts)
    lr = _lr("text_vec", "text", 1.0 / max(1, sum(counts)), "class_weight", max_iter=MAX_ITER, tol=1e-6)
    hashed = "text_tf" in train.columns
    features = fit_text_features(data, hashed=hashed)
    vectors = features.transform(data).select("text_vec", "label", "class_weight").persist()
    try:
        return PipelineModel([*(word_hashing() if hashed else []), *features.stages, lr.fit(vectors)])
    finally:
        vectors.unpersist()


def score_text(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``text_score`` (positive-class probability of the text model)."""
    if "text_tf" in df.columns:
        model = PipelineModel(model.stages[len(word_hashing()):])
    out = model.transform(df).withColumn("text_score", _positive("text_prob"))
    return _drop_outputs(out, "text").drop(*_TEXT_STEPS)


# ------------------------------------------------------------------ signals

def signal_stats(train: DataFrame) -> dict[str, tuple[float, float]]:
    """Population mean and divisor (std, or 1 when 0) of each signal."""
    aggs = []
    for c in SIGNAL_COLUMNS:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    out = {}
    for c in SIGNAL_COLUMNS:
        m, s = row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0
        out[c] = (float(m), float(s) if s > 0 else 1.0)
    return out


def standardized_signals(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Signals standardized with the given mean and divisor."""
    return df.withColumns({f"z_{c}": (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(d)
                           for c, (m, d) in stats.items()})


def fit_signals_model(train: DataFrame, stats: dict[str, tuple[float, float]]) -> PipelineModel:
    """Class-balanced logistic model on the standardized signals.

    Videos with the same signals and label count as one row of their summed weight, so a
    step of the fit reads at most a few hundred rows however many videos there are."""
    counts = class_counts(train)
    alike = with_class_weights(train, counts).groupBy(*SIGNAL_COLUMNS, "label").agg(F.sum("class_weight").alias("class_weight"))
    data = standardized_signals(materialize(alike.coalesce(1), "signal_patterns"), stats)
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in SIGNAL_COLUMNS], outputCol="signal_vec")
    lr = _lr("signal_vec", "signal", 1.0 / max(1, sum(counts)), "class_weight", max_iter=1000, tol=1e-12)
    return Pipeline(stages=[assembler, lr]).fit(data)


def score_signals(df: DataFrame, model: PipelineModel, stats) -> DataFrame:
    """Add ``psychology_score`` from the signals model."""
    out = model.transform(standardized_signals(df, stats)).withColumn("psychology_score", _positive("signal_prob"))
    return _drop_outputs(out, "signal").drop("signal_vec", *[f"z_{c}" for c in SIGNAL_COLUMNS])


def signal_coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """Coefficient per signal name, then the intercept."""
    lr = model.stages[-1]
    coefs = list(lr.coefficients.toArray())
    return [*zip(SIGNAL_COLUMNS, map(float, coefs)), ("intercept", float(lr.intercept))]


# ------------------------------------------------------------------ numeric

def forest_stages() -> list:
    """Indexers, one-hot encoders (unseen -> all zeros) and the assembler of the forest input."""
    return [
        StringIndexer(inputCols=["video_category_id", "country"], outputCols=["cat_idx", "country_idx"],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["cat_idx", "country_idx"], outputCols=["cat_vec", "country_vec"],
                      dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=[*_FOREST_NUMBERS, "cat_vec", "country_vec"], outputCol="numeric_vec",
                        handleInvalid="keep"),
    ]


def fit_logistic(rows: DataFrame, features: list[str], target: Column, penalty: float) -> list[float]:
    """Coefficients, then the intercept, of a logistic model with few features.

    Minimizes the summed cross-entropy against ``target`` (0 to 1) plus
    ``penalty / 2`` times the squared coefficients, by Newton steps; each step is one
    small aggregate over ``rows``.  A step that does not lower the loss is halved.
    """
    size = len(features) + 1
    x = [*[F.col(name).cast("double") for name in features], F.lit(1.0)]
    ridge = np.array([penalty] * len(features) + [0.0])
    best, step, least = np.zeros(size), np.zeros(size), math.inf
    for _ in range(100):
        beta = best + step
        z = reduce(lambda total, part: total + part, [F.lit(float(b)) * v for b, v in zip(beta, x, strict=True)])
        p = 1 / (1 + F.exp(-z))
        loss = F.greatest(z, F.lit(0.0)) - z * target + F.log1p(F.exp(-F.abs(z)))
        sums = [loss, *[(p - target) * v for v in x], *[p * (1 - p) * x[i] * x[j] for i in range(size) for j in range(i + 1)]]
        found = [value or 0.0 for value in rows.agg(*[F.sum(c).alias(f"s{i}") for i, c in enumerate(sums)]).first()]
        now = found[0] + (ridge * beta * beta).sum() / 2
        if now > least + 1e-12 * abs(least):
            step /= 2
            continue
        done, best, least = least - now <= 1e-13 * abs(now), beta, now
        curve = np.zeros((size, size))
        curve[np.tril_indices(size)] = found[1 + size:]
        curve = curve + np.tril(curve, -1).T + np.diag(ridge)
        step = -np.linalg.lstsq(curve, np.array(found[1:1 + size]) + ridge * beta, rcond=1e-12)[0]
        if done or np.abs(step).max() < 1e-10:
            break
    return best.tolist()


def logistic(coefficients: list[float], features: list[str]) -> Column:
    """Probability by a model of :func:`fit_logistic`."""
    z = reduce(lambda total, part: total + part, [F.lit(b) * F.col(name) for b, name in zip(coefficients, features, strict=False)], F.lit(coefficients[-1]))
    return 1 / (1 + F.exp(-z))


def fit_platt(scores: DataFrame, score_col: str, label: str = "will_trend") -> tuple[float, float]:
    """Sigmoid calibration: a, b minimizing the cross-entropy of
    1 / (1 + exp(a * s + b)) against smoothed targets (positives
    (N+ + 1) / (N+ + 2), negatives 1 / (N- + 2)), unregularized.
    """
    neg, pos = class_counts(scores, label)
    target = F.when(F.col(label) == 1, F.lit((pos + 1.0) / (pos + 2.0))).otherwise(F.lit(1.0 / (neg + 2.0)))
    slope, intercept = fit_logistic(scores.where(F.col(score_col).isNotNull()), [score_col], target, 0.0)
    return -slope, -intercept


def one_part_per_core(rows: DataFrame) -> DataFrame:
    """Merge parts until there is at most one for each core, without moving rows.

    Every task that scores with a forest unpacks the whole forest first, however few rows
    it has.  Forests and parts both grow with the data, so this would outgrow the scoring."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


@dataclass
class CalibratedForest:
    forest: PipelineModel
    platt: list[tuple[float, float]] = field(default_factory=list)


def fit_calibrated_forest(train: DataFrame) -> CalibratedForest:
    """Forest on the fit part; Platt sigmoids on two folds of the calibration
    part, averaged at scoring time."""
    parts = with_calibration_split(train)
    fit_rows = parts.where(F.col("part") == "fit").drop("part")
    cal_rows = parts.where(F.col("part") == "calibration").drop("part")
    counts = class_counts(fit_rows)
    # Every task of a level sends figures for each node of the level: no more parts than cores.
    data = one_part_per_core(with_class_weights(fit_rows, counts).select(*SCORE_INPUTS["numeric_score"], "label", "class_weight")).persist()
    rf = RandomForestClassifier(featuresCol="numeric_vec", labelCol="label", weightCol="class_weight",
                                probabilityCol="forest_prob", rawPredictionCol="forest_raw",
                                predictionCol="forest_pred", **FOREST_PARAMS, **FOREST_EXECUTION)
    try:
        forest = Pipeline(stages=[*forest_stages(), rf]).fit(data)
    finally:
        data.unpersist()
    scored = forest.transform(one_part_per_core(cal_rows)).withColumn("forest_score", _positive("forest_prob")) \
        .withColumn("fold", (hash_unit("video_id", CALIBRATION_FOLD_SALT) < 0.5).cast("int"))
    # Each step of a fit reads the scores again.  They are stored, because even cached ones
    # would send the whole forest with every task.
    scored = materialize(scored.select("will_trend", "forest_score", "fold"), "forest_scores")
    return CalibratedForest(forest, [fit_platt(scored.where(F.col("fold") == k), "forest_score") for k in (0, 1)])


def score_numeric(df: DataFrame, model: CalibratedForest) -> DataFrame:
    """Add ``numeric_score``: the forest score through the averaged Platt sigmoids."""
    out = model.forest.transform(one_part_per_core(df)).withColumn("__fs", _positive("forest_prob"))
    cal = [F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * F.col("__fs") + F.lit(b))) for a, b in model.platt]
    avg = cal[0]
    for c in cal[1:]:
        avg = avg + c
    out = out.withColumn("numeric_score", avg / F.lit(float(len(cal))))
    return out.drop("__fs", "forest_prob", "forest_raw", "forest_pred", "cat_idx", "country_idx",
                    "cat_vec", "country_vec", "numeric_vec")


# ------------------------------------------------------------------ meta

SCORE_COLUMNS = ["text_score", "numeric_score", "psychology_score"]


def fit_meta(oof: DataFrame) -> list[float]:
    """Unweighted logistic model (C = 1) on the three base scores: their
    coefficients, then the intercept."""
    return fit_logistic(oof, SCORE_COLUMNS, F.col("label"), 1.0)


def score_meta(df: DataFrame, meta: list[float]) -> DataFrame:
    """Add ``final_probability`` from the meta model."""
    return df.withColumn("final_probability", logistic(meta, SCORE_COLUMNS))


# ------------------------------------------------------------------ bundle

@dataclass
class BaseModels:
    text: PipelineModel
    numeric: CalibratedForest
    signals: PipelineModel
    signal_stats: dict[str, tuple[float, float]]


@dataclass
class Bundle:
    base: BaseModels
    meta: list[float]
    clip: tuple[float, float]
    impute: dict[str, float]
    train_rows: int


def fit_base_models(train: DataFrame) -> BaseModels:
    """The three base models of one training set."""
    stats = signal_stats(train)
    return BaseModels(fit_text_model(train), fit_calibrated_forest(train),
                      fit_signals_model(train, stats), stats)


def score_base(df: DataFrame, base: BaseModels) -> DataFrame:
    """Add the three base scores; one that the rows already have is kept."""
    steps = {"text_score": lambda rows: score_text(rows, base.text), "numeric_score": lambda rows: score_numeric(rows, base.numeric),
             "psychology_score": lambda rows: score_signals(rows, base.signals, base.signal_stats)}
    return reduce(lambda rows, name: rows if name in df.columns else steps[name](rows), SCORE_COLUMNS, df)


def score_all(df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the three base scores and the final probability."""
    return score_meta(score_base(df, bundle.base), bundle.meta)


def numeric_means(train: DataFrame) -> dict[str, float]:
    """Mean of each numeric feature (fills missing serving values)."""
    row = train.agg(*[F.avg(c).alias(c) for c in NUMERIC_FEATURES]).first()
    return {c: float(row[c]) if row[c] is not None else 0.0 for c in NUMERIC_FEATURES}


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write every model of the bundle and one parameter table."""
    bundle.base.text.write().save(f"{path}/text")
    bundle.base.numeric.forest.write().save(f"{path}/forest")
    bundle.base.signals.write().save(f"{path}/signals")
    params = [("train_rows", float(bundle.train_rows)), *[(f"meta.{i}", value) for i, value in enumerate(bundle.meta)]]
    params += [("clip.q_vpv", bundle.clip[0]), ("clip.q_spv", bundle.clip[1])]
    params += [(f"platt.{i}.a", a) for i, (a, _b) in enumerate(bundle.base.numeric.platt)]
    params += [(f"platt.{i}.b", b) for i, (_a, b) in enumerate(bundle.base.numeric.platt)]
    params += [(f"signal.mean.{c}", m) for c, (m, _d) in bundle.base.signal_stats.items()]
    params += [(f"signal.divisor.{c}", d) for c, (_m, d) in bundle.base.signal_stats.items()]
    params += [(f"impute.{c}", v) for c, v in bundle.impute.items()]
    spark.createDataFrame(params, "name string, value double").coalesce(1) \
        .write.mode("error").parquet(f"{path}/params")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a saved bundle (models once, parameters as plain values)."""
    p = {r["name"]: float(r["value"]) for r in spark.read.parquet(f"{path}/params").collect()}
    n_platt = len([k for k in p if k.startswith("platt.") and k.endswith(".a")])
    platt = [(p[f"platt.{i}.a"], p[f"platt.{i}.b"]) for i in range(n_platt)]
    stats = {c: (p[f"signal.mean.{c}"], p[f"signal.divisor.{c}"]) for c in SIGNAL_COLUMNS}
    base = BaseModels(PipelineModel.load(f"{path}/text"),
                      CalibratedForest(PipelineModel.load(f"{path}/forest"), platt),
                      PipelineModel.load(f"{path}/signals"), stats)
    return Bundle(base, [p[f"meta.{i}"] for i in range(len(SCORE_COLUMNS) + 1)], (p["clip.q_vpv"], p["clip.q_spv"]),
                  {c: p[f"impute.{c}"] for c in NUMERIC_FEATURES}, int(p["train_rows"]))


# ------------------------------------------------------------------ evaluation

def roc_auc(df: DataFrame, score: str, label: str = "will_trend") -> DataFrame:
    """Positives, negatives and AUC (ties counted half) of ``score``.

    The curve comes from Spark's distributed sort of distinct scores
    (``numBins=0`` keeps every distinct score, so the area is exact).
    """
    data = df.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label")) \
             .where(F.col("score").isNotNull() & F.col("label").isNotNull())
    neg, pos = class_counts(data, "label")
    auc = None
    if pos and neg:
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                           metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(data))
    spark = df.sparkSession
    return spark.createDataFrame([(pos, neg, auc)], "positives bigint, negatives bigint, auc double")


@dataclass
class TrainingResult:
    bundle: Bundle
    stack: DataFrame
    test_scores: DataFrame
    train_rows: int
    test_rows: int
    frame: DataFrame


STACK_COLUMNS = ["video_id", "part", "will_trend", "label", *SCORE_COLUMNS]


def with_stack_fold(rows: DataFrame, folds: int) -> DataFrame:
    """Add ``stack_fold``, from a hash of the video id."""
    return rows.withColumn("stack_fold", F.floor(hash_unit("video_id", STACK_FOLD_SALT) * folds).cast("int"))


def fit_stacked(train: DataFrame, clip: tuple[float, float], folds: int = 2, parallelism: int = 3) -> tuple[Bundle, DataFrame]:
    """Fit the base models on all of ``train`` and the meta model on out-of-fold scores:
    a row's scores for it come from models that were fitted without the row's fold.

    ``train`` has the model inputs (:func:`with_model_inputs`).  The sets of base models
    (all rows, and one without each fold) are independent; up to ``parallelism`` of them
    are fitted at once, as concurrent Spark jobs.  Returns the bundle and the stored
    out-of-fold scores.
    """
    rows = with_hashed_words(with_stack_fold(train, folds)).drop("combined_text", *_TEXTS).persist()
    try:
        fit_sets = [rows, *[rows.where(F.col("stack_fold") != k) for k in range(folds)]]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            base, *others = pool.map(fit_base_models, fit_sets)
        scored = [score_base(rows.where(F.col("stack_fold") == k), models) for k, models in enumerate(others)]
        kept = [c for c in STACK_COLUMNS if c in rows.columns or c in SCORE_COLUMNS]
        oof = materialize(reduce(lambda a, b: a.unionByName(b), [s.select(*kept) for s in scored]), "fold_scores")
        return Bundle(base, fit_meta(oof), clip, numeric_means(rows), oof.count()), oof
    finally:
        rows.unpersist()


def train_stacked(frame: DataFrame, clip: tuple[float, float], folds: int = 2,
                  parallelism: int = 3) -> TrainingResult:
    """Fit all models on the training part of the stored ``frame`` and score its test part."""
    data = with_model_inputs(with_split(frame))
    bundle, oof = fit_stacked(data.where(F.col("part") == "train"), clip, folds, parallelism)
    test = materialize(score_base(data.where(F.col("part") == "test"), bundle.base).select(*STACK_COLUMNS), "test_scores")
    return TrainingResult(bundle, oof.unionByName(test), score_meta(test, bundle.meta), bundle.train_rows, test.count(), frame)
