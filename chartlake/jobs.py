"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler or a notebook calls.  Each reads the
stored tables below ``base`` (``<base>/<table>.parquet``), builds its plan with
the library and returns the resulting DataFrame.  Jobs that must persist
results write below the session's shared work folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans import dashboard as D
from chartlake.plans import features as FE
from chartlake.plans import labels as L
from chartlake.plans import trends as T
from chartlake.session import apply_conf, ensure_work_dir, materialize
from chartlake.sources import tables as S


def _snap(spark: SparkSession, base: str) -> DataFrame:
    return S.read_snapshots(spark, base)


def _lex(spark: SparkSession, base: str) -> DataFrame:
    return S.read_lexicon(spark, base)


# ------------------------------------------------------------ scans

def snapshot_scan(spark: SparkSession, base: str, countries=None) -> DataFrame:
    """Snapshot rows of the chosen countries (all nine by default)."""
    return S.snapshot_scan(_snap(spark, base), countries)


def label_scan(spark: SparkSession, base: str) -> DataFrame:
    """The label inputs of every snapshot row, tagged with its country."""
    return S.label_scan(_snap(spark, base))


# ------------------------------------------------------------ labels

def country_medians(spark: SparkSession, base: str) -> DataFrame:
    """Exact median views, likes and comments per country."""
    return L.country_medians(_snap(spark, base)).orderBy("country")


def approx_country_medians(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based per-country medians for very large histories."""
    return L.country_medians(_snap(spark, base), exact=False).orderBy("country")


def country_view_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Per-country trend thresholds scaled by the base country."""
    return L.country_thresholds(L.country_medians(_snap(spark, base))).orderBy("country")


def will_trend_label(spark: SparkSession, base: str) -> DataFrame:
    """Trend label of every snapshot row."""
    return L.will_trend_label(_snap(spark, base))


def rate_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Share of trending rows per country."""
    return L.rate_by_country(_snap(spark, base))


def label_writeback(spark: SparkSession, base: str) -> DataFrame:
    """The snapshot table written back with per-(video, country) labels."""
    return L.label_writeback(spark, _snap(spark, base))


def label_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole labelling job; returns the written per-(video, country) labels."""
    return L.label_job(spark, _snap(spark, base))


def first_appearance(spark: SparkSession, base: str) -> DataFrame:
    """Each video's earliest chart row."""
    from chartlake.operators.dedup import first_appearance as fa
    return fa(_snap(spark, base))


def training_labels(spark: SparkSession, base: str) -> DataFrame:
    """Training-time labels, one per video."""
    return L.training_labels(_snap(spark, base))


def rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Trend rate per category on training labels."""
    return L.rate_by_category(_snap(spark, base))


def class_balance(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each training label value."""
    return L.class_balance(_snap(spark, base))


# ------------------------------------------------------------ dashboard

def dashboard_filter(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Snapshot rows matching the dashboard filters."""
    return D.dashboard_filter(_snap(spark, base), country, category)


def filter_options(spark: SparkSession, base: str) -> DataFrame:
    """Choices of the two dashboard filters."""
    return D.filter_options(_snap(spark, base))


def unique_videos(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """One row per video after the filters, in export-file order."""
    return D.unique_videos(_snap(spark, base), country, category)


def kpi_cards(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Dashboard key figures."""
    return D.kpi_cards(_snap(spark, base), country, category)


def kpi_formatted(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Key figures as compact text."""
    return D.kpi_formatted(_snap(spark, base), country, category)


def category_counts(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Unique videos per category."""
    return D.category_counts(_snap(spark, base), country, category)


def category_counts_all(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot rows per category."""
    return D.category_counts_all(_snap(spark, base))


def country_counts(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Unique videos per country."""
    return D.country_counts(_snap(spark, base), country, category)


def category_share(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Percent share of each category among unique videos."""
    return D.category_share(_snap(spark, base), country, category)


def category_share_top8(spark: SparkSession, base: str) -> DataFrame:
    """The eight largest categories with their share of those eight."""
    return D.category_share_top8(_snap(spark, base))


def top_channels(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Ten channel titles with most unique videos."""
    return D.top_channels(_snap(spark, base), country, category)


def top_channels_all(spark: SparkSession, base: str) -> DataFrame:
    """Ten channel titles with most snapshot rows."""
    return D.top_channels_all(_snap(spark, base))


def trending_timeline(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Snapshot rows per trending date."""
    return D.trending_timeline(_snap(spark, base), country, category)


def category_country_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Category by country row counts."""
    return D.category_country_matrix(_snap(spark, base))


def views_likes_grid(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Views against likes count grid per country."""
    return D.views_likes_grid(_snap(spark, base), country, category)


def views_histogram(spark: SparkSession, base: str, country: str = "All", category: str = "All") -> DataFrame:
    """Forty-bin views distribution of unique videos."""
    return D.views_histogram(_snap(spark, base), country, category)


def approx_unique_channels(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct channels per country and day."""
    return D.approx_unique_channels(_snap(spark, base))


def date_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Publish and trending days in UTC."""
    return D.date_normalize(_snap(spark, base))


def row_sample(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """A reproducible sample of n rows."""
    return D.row_sample(_snap(spark, base), n)


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Type and non-null count of every snapshot column."""
    return D.column_profile(_snap(spark, base))


# ------------------------------------------------------------ features

def channel_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Per-video channel ratios of the training rows."""
    return FE.channel_ratios(_snap(spark, base))


def clip_values(spark: SparkSession, base: str) -> DataFrame:
    """Upper clip bounds of the two per-video ratios."""
    return FE.clip_values_report(_snap(spark, base))


def clipped_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Clipped, log-scaled per-video ratios."""
    return FE.clipped_ratios(_snap(spark, base))


def log_features(spark: SparkSession, base: str) -> DataFrame:
    """Log-scaled channel and duration features."""
    return FE.log_features(_snap(spark, base))


def channel_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Legacy flag and video-volume buckets."""
    return FE.channel_buckets(_snap(spark, base))


def numeric_clean(spark: SparkSession, base: str) -> DataFrame:
    """Training rows with complete numeric features."""
    return FE.numeric_clean(_snap(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Summary statistics of the numeric features."""
    return FE.describe_numeric(_snap(spark, base))


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Training text cleaning of the four text columns."""
    return FE.clean_text_report(_snap(spark, base))


def combined_text(spark: SparkSession, base: str) -> DataFrame:
    """The combined text the text model reads."""
    return FE.combined_text_report(_snap(spark, base))


def lexicon_flags(spark: SparkSession, base: str) -> DataFrame:
    """Keyword flags by substring match."""
    return FE.lexicon_flags_report(_snap(spark, base), _lex(spark, base), whole_word=False)


def lexicon_flags_word(spark: SparkSession, base: str) -> DataFrame:
    """Keyword flags by whole-word match."""
    return FE.lexicon_flags_report(_snap(spark, base), _lex(spark, base), whole_word=True)


def title_signals(spark: SparkSession, base: str) -> DataFrame:
    """Digit, question and exclamation flags of raw titles."""
    return FE.title_signals(_snap(spark, base))


def title_desc_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Share of title words found in the description."""
    return FE.title_desc_overlap(_snap(spark, base))


def length_box_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Box statistics of cleaned text lengths per label."""
    return FE.length_box_by_label(_snap(spark, base))


def rate_by_signals(spark: SparkSession, base: str) -> DataFrame:
    """Trend rate per combination of the eight signals."""
    return FE.rate_by_signals(_snap(spark, base), _lex(spark, base))


def feature_frame(spark: SparkSession, base: str) -> DataFrame:
    """Whole feature job: writes the model input table and returns it."""
    frame = FE.feature_frame(_snap(spark, base), _lex(spark, base))
    return FE.write_feature_table(spark, frame)


def _frame(spark: SparkSession, base: str) -> DataFrame:
    """The feature frame, stored once so each statistic scans stored rows."""
    return materialize(FE.feature_frame(_snap(spark, base), _lex(spark, base)), "feature_frame")


def feature_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Fifty-bin histograms of the numeric features."""
    return FE.feature_histograms(_frame(spark, base))


def hist_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Per-class density histograms."""
    return FE.hist_by_label(_frame(spark, base))


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box statistics of the numeric features and raw log views per video."""
    rows = FE.feature_rows(_snap(spark, base), FE.lexicon_words(_lex(spark, base)))
    cols = ["video_id", *FE.NUMERIC_FEATURES, "log_views_per_video_raw"]
    return FE.box_stats(materialize(rows.select(*cols), "box_rows"))


def _frame_plan(spark: SparkSession, base: str) -> DataFrame:
    """The feature frame as a plan, for statistics that scan it once."""
    return FE.feature_frame(_snap(spark, base), _lex(spark, base))


def corr_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of features and label (one aggregate scan)."""
    return FE.corr_matrix(_frame_plan(spark, base))


def scaler_stats(spark: SparkSession, base: str) -> DataFrame:
    """Standardization statistics (one aggregate scan)."""
    return FE.scaler_stats(_frame_plan(spark, base))


# ------------------------------------------------------------ ingest

def _videos(spark: SparkSession, base: str) -> DataFrame:
    from chartlake.sources.landing import read_video_items
    return read_video_items(spark, S.table_path(base, "video_payloads"))


def _channels(spark: SparkSession, base: str) -> DataFrame:
    from chartlake.sources.landing import read_channel_items
    return read_channel_items(spark, S.table_path(base, "channel_payloads"))


def ingest_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Each landed video item flattened with its run's channel item."""
    from chartlake.plans import ingest as I
    return I.ingest_flatten(_videos(spark, base), _channels(spark, base))


def duration_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Seconds of each landed ISO-8601 duration."""
    from chartlake.plans import ingest as I
    return I.duration_seconds(_videos(spark, base))


def channel_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Latest item of every channel with parsed counts."""
    from chartlake.plans import ingest as I
    return I.channel_lookup(_channels(spark, base))


def channel_growth(spark: SparkSession, base: str) -> DataFrame:
    """Subscriber and view change per channel over the landing period."""
    from chartlake.plans import ingest as I
    return I.channel_growth(_channels(spark, base))


def late_landing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Late landings per run date and country."""
    from chartlake.plans import ingest as I
    return I.late_landing_counts(_videos(spark, base))


def payload_quarantine(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Landed items set aside with their reasons (written to a quarantine folder).

    The other items are appended to the snapshot table at ``table_path``, by
    default a new one."""
    from chartlake.plans import ingest as I
    from chartlake.session import new_output_dir
    reasons, accepted = I.payload_quarantine(spark, _videos(spark, base))
    I.append_new_keys(spark, I.flatten_videos(accepted, _channels(spark, base)), table_path or new_output_dir(spark, "snapshots_accepted"))
    return reasons


def payload_ingest(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Whole ingest job: history plus new natural keys from the landings.

    They are appended to the table at ``table_path``; by default a new one."""
    from chartlake.plans import ingest as I
    return I.payload_ingest(spark, _snap(spark, base), _videos(spark, base), _channels(spark, base), table_path)


def snapshot_upsert(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """History merged with the landings, one row per natural key.

    They are merged into the table at ``table_path``; by default a new one."""
    from chartlake.plans import ingest as I
    return I.snapshot_upsert(spark, _snap(spark, base), _videos(spark, base), _channels(spark, base), table_path)


def daily_refresh(spark: SparkSession, base: str, table_path: str | None = None, quarantine_path: str | None = None,
                  labelled_path: str | None = None) -> DataFrame:
    """Whole daily run: valid landings into the snapshot table, the others into
    quarantine, labels for the grown table, and a report per country.

    A table that does not exist yet starts as the history.  All three tables are new
    by default."""
    from chartlake.plans.ingest import start_table
    from chartlake.plans.refresh import daily_refresh as refresh
    from chartlake.session import new_output_dir
    table_path = table_path or new_output_dir(spark, "snapshots")
    start_table(_snap(spark, base), table_path)
    return refresh(spark, _videos(spark, base), _channels(spark, base), table_path, quarantine_path or new_output_dir(spark, "quarantine"),
                   labelled_path or new_output_dir(spark, "snapshots_labelled"))


def csv_union_scan(spark: SparkSession, base: str) -> DataFrame:
    """Typed snapshot rows of the CSV export shards."""
    from chartlake.sources.csv_exports import csv_union_scan as scan
    return scan(S.read_table(spark, base, "csv_exports"))


def dashboard_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The snapshot table as nine CSV exports below ``path`` (by default a new folder), read back."""
    from chartlake.session import new_output_dir
    from chartlake.sources import csv_writer as W
    path = path or new_output_dir(spark, "exports")
    W.write_country_exports(_snap(spark, base), path)
    return W.read_country_exports(spark, path)


# ------------------------------------------------------------ learning

#: Bundles trained by this Spark application, by tables and their state.
_TRAINED: dict[tuple, tuple[str, object]] = {}


def _frame_parts(spark: SparkSession, base: str) -> DataFrame:
    from chartlake.plans import models as M
    return M.with_split(_frame(spark, base))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Training/test part of each feature-frame row."""
    return _frame_parts(spark, base).select("video_id", "will_trend", "part")


def _train_part(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql import functions as F
    return _frame_parts(spark, base).where(F.col("part") == "train").drop("part")


def calibration_split(spark: SparkSession, base: str) -> DataFrame:
    """Fit/calibration part of each training-part row."""
    from chartlake.plans import models as M
    return M.with_calibration_split(_train_part(spark, base)).select("video_id", "will_trend", "part")


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced class weights of the training part."""
    from chartlake.plans import models as M
    return M.class_weights(_train_part(spark, base))


def roc_auc(spark: SparkSession, base: str, score: str = "log_subscriber_count") -> DataFrame:
    """AUC of a numeric feature against the training label."""
    from chartlake.plans import models as M
    return M.roc_auc(_frame(spark, base), score)


def text_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Hashed, normalized text vector of each feature-frame row."""
    from chartlake.plans import models as M
    return M.text_vectors(_frame(spark, base))


def _split_model_inputs(spark: SparkSession, base: str):
    from pyspark.sql import functions as F
    from chartlake.plans import models as M
    data = M.with_model_inputs(_frame_parts(spark, base))
    return (data.where(F.col("part") == "train").drop("part"),
            data.where(F.col("part") == "test").drop("part"))


def text_model(spark: SparkSession, base: str) -> DataFrame:
    """Text scores of the test part from the text model fit on the training part."""
    from chartlake.plans import models as M
    train, test = _split_model_inputs(spark, base)
    return M.score_text(test, M.fit_text_model(train)).select("video_id", "will_trend", "text_score")


def channel_model(spark: SparkSession, base: str) -> DataFrame:
    """Calibrated-forest scores of the test part."""
    from chartlake.plans import models as M
    train, test = _split_model_inputs(spark, base)
    return M.score_numeric(test, M.fit_calibrated_forest(train)).select("video_id", "will_trend", "numeric_score")


def platt_calibration(spark: SparkSession, base: str, score: str = "log_subscriber_count") -> DataFrame:
    """Sigmoid calibration of a feature over the calibration part."""
    from pyspark.sql import functions as F
    from chartlake.plans import models as M
    cal = M.with_calibration_split(_train_part(spark, base)).where(F.col("part") == "calibration") \
        .where(F.col(score).isNotNull())
    a, b = M.fit_platt(cal, score)
    rows = cal.count()
    return spark.createDataFrame([(a, b, rows)], "a double, b double, rows bigint")


def signals_model(spark: SparkSession, base: str) -> DataFrame:
    """Coefficients of the standardized-signals logistic model."""
    from chartlake.plans import models as M
    train, _test = _split_model_inputs(spark, base)
    stats = M.signal_stats(train)
    model = M.fit_signals_model(train, stats)
    return spark.createDataFrame(M.signal_coefficients(model), "name string, value double")


def _trained(spark: SparkSession, base: str):
    """Train (once per application and state of the tables) and save the
    bundle; returns (bundle path, training result)."""
    from chartlake.plans import models as M
    from chartlake.session import new_output_dir
    key = (spark.sparkContext.applicationId, base, *[S.table_state(spark, base, t) for t in ("trending_snapshots", "keyword_lexicon")])
    if key not in _TRAINED:
        snap = _snap(spark, base)
        rows = L.training_rows(snap, FE.FEATURE_SOURCES)
        stats = FE.training_statistics(rows)
        frame = materialize(FE.feature_frame(snap, _lex(spark, base), rows=rows, stats=stats), "feature_frame")
        result = M.train_stacked(frame, FE.stored_clip_bounds(stats))
        path = new_output_dir(spark, "bundle")
        M.save_bundle(spark, result.bundle, path)
        _TRAINED[key] = (path, result)
    return _TRAINED[key]


def stack_scores(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-fold base scores of training rows and base scores of test rows."""
    _path, result = _trained(spark, base)
    return result.stack.select("video_id", "part", "text_score", "numeric_score", "psychology_score")


def stacked_model(spark: SparkSession, base: str) -> DataFrame:
    """Final probability of each test row from the meta model."""
    _path, result = _trained(spark, base)
    return result.test_scores.select("video_id", "will_trend", "final_probability")


def training_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole training job: row counts and test AUC; the bundle is saved."""
    from pyspark.sql import functions as F
    from chartlake.plans import models as M
    _path, result = _trained(spark, base)
    auc = M.roc_auc(result.test_scores, "final_probability").select("auc").first()["auc"]
    return spark.createDataFrame([(result.train_rows, result.test_rows, auc)],
                                 "train_rows bigint, test_rows bigint, test_auc double") \
        .select("train_rows", "test_rows", F.col("test_auc"))


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return S.read_scoring_requests(spark, base)


def score_features(spark: SparkSession, base: str) -> DataFrame:
    """Serving feature row of each scoring request."""
    from chartlake.plans import scoring as SC
    return SC.score_features(_requests(spark, base), FE.lexicon_words(_lex(spark, base)))


def serving_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each input of the submitted videos has moved from the training videos."""
    from chartlake.plans.drift import serving_drift as drift
    return drift(_snap(spark, base), _requests(spark, base))


def confidence_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Confidence band and percent text of stand-in probabilities."""
    from chartlake.plans import scoring as SC
    return SC.confidence_report(_requests(spark, base), FE.lexicon_words(_lex(spark, base)))


def one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Indicator columns of category and country for each request."""
    from pyspark.sql import functions as F
    from chartlake.plans import scoring as SC
    rows = L.training_rows(_snap(spark, base), ["video_category_id"])
    levels = (rows.select(F.lit("cat").alias("f"), F.col("video_category_id").alias("v"))
              .unionByName(rows.select(F.lit("country").alias("f"), F.col("video_trending_country").alias("v")))
              .where(F.col("v").isNotNull()).distinct().collect())
    cats = sorted(r["v"] for r in levels if r["f"] == "cat")
    countries = sorted(r["v"] for r in levels if r["f"] == "country")
    return SC.one_hot(_requests(spark, base), cats, countries)


def score_batch(spark: SparkSession, base: str, bundle_path: str | None = None) -> DataFrame:
    """Whole scoring job: load the saved bundle, score every request, write
    the scores keyed by request id and return them.

    The bundle is the one at ``bundle_path``, else the one that :func:`retrain_job`
    promoted for these tables; only without either is one trained."""
    from chartlake.plans import models as M
    from chartlake.plans import retraining as R
    from chartlake.plans import scoring as SC
    from chartlake.session import new_output_dir
    path = bundle_path or R.promoted_bundle(spark, _promotions(spark), base) or _trained(spark, base)[0]
    scores = SC.score_requests(_requests(spark, base), FE.lexicon_words(_lex(spark, base)), M.load_bundle(spark, path))
    out = new_output_dir(spark, "scores")
    scores.write.mode("error").parquet(out)
    return spark.read.parquet(out)


def _promotions(spark: SparkSession) -> str:
    return f"{ensure_work_dir(spark).rstrip('/')}/promoted_models"


def retrain_job(spark: SparkSession, base: str, current_path: str | None = None, eval_from: str | None = None) -> DataFrame:
    """Whole retraining job: a candidate bundle from newer videos against the current
    one, on videos neither has seen.  The better one is promoted: :func:`score_batch`
    loads it next.

    Without ``current_path`` the current bundle is trained too, on videos up to three
    months before ``eval_from`` (by default the first day of the latest quarter)."""
    from chartlake.plans import retraining as R
    from chartlake.session import new_output_dir
    rows = R.dated_feature_rows(_snap(spark, base), _lex(spark, base))
    return R.retrain(rows, current_path, new_output_dir(spark, "bundle_current"), new_output_dir(spark, "bundle_candidate"),
                     _promotions(spark), base, eval_from)


def feature_importance(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """How much the AUC on the test part falls when one model input is shuffled."""
    from pyspark.sql import functions as F
    from chartlake.plans import models as M
    from chartlake.plans.importance import feature_importance as importance
    _path, result = _trained(spark, base)
    return importance(M.with_split(result.frame).where(F.col("part") == "test").drop("part"), result.bundle, seed)


def model_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Final probabilities of the requests from the in-memory and the
    reloaded bundle, side by side."""
    from chartlake.plans import models as M
    from chartlake.plans import scoring as SC
    path, result = _trained(spark, base)
    words = FE.lexicon_words(_lex(spark, base))
    req = _requests(spark, base)
    mem = M.score_all(SC.model_inputs(req, words, result.bundle), result.bundle) \
        .select("request_id", "final_probability").withColumnRenamed("final_probability", "in_memory")
    loaded = M.load_bundle(spark, path)
    again = M.score_all(SC.model_inputs(req, words, loaded), loaded) \
        .select("request_id", "final_probability").withColumnRenamed("final_probability", "reloaded")
    return mem.join(again, "request_id").orderBy("request_id")


def clean_text_serving(spark: SparkSession, base: str) -> DataFrame:
    """Serving text cleaning of every scoring request."""
    from chartlake.functions import text as X
    req = _requests(spark, base)
    return req.select(
        "request_id",
        X.clean_serving("video_title").alias("video_title"),
        X.clean_serving("video_description").alias("video_description"),
        X.clean_serving(X.tags_as_words("video_tags")).alias("video_tags"),
        X.clean_serving("channel_title").alias("channel_title"))


def trend_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive trending days per video and country."""
    return D.trend_streaks(_snap(spark, base))


def cross_country_reach(spark: SparkSession, base: str) -> DataFrame:
    """Countries and day span of each video's trending life."""
    return D.cross_country_reach(_snap(spark, base))


def category_rate_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Trend rate per category and country on training labels."""
    return L.category_rate_by_country(_snap(spark, base))


def publish_to_trend_lag(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles of hours from publishing to first chart day, per category."""
    return D.publish_to_trend_lag(_snap(spark, base))


def channel_chart_share(spark: SparkSession, base: str) -> DataFrame:
    """Each channel's share of chart rows per country and month."""
    return D.channel_chart_share(_snap(spark, base))


def trend_decay(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each video by days since its first chart day in a country."""
    return T.trend_decay(_snap(spark, base))


def country_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Videos that the charts of two countries share, and who charts them first."""
    return T.country_overlap(_snap(spark, base))


def threshold_history(spark: SparkSession, base: str, path: str | None = None, days: int = 28) -> DataFrame:
    """Each country's trend thresholds on every day, from the rows of the last ``days`` days.

    The state at ``path``, by default a new one, is brought up to date: only days after its
    last one are worked out."""
    from chartlake.plans.threshold_history import read_threshold_history, update_threshold_history
    from chartlake.session import new_output_dir
    path = path or new_output_dir(spark, "threshold_history")
    update_threshold_history(spark, _snap(spark, base), path, days)
    return read_threshold_history(spark, path)


def channel_retention(spark: SparkSession, base: str) -> DataFrame:
    """Channels on the charts per month and dashboard filter, and those that were there a month before."""
    from chartlake.plans import retention as R
    from chartlake.session import new_output_dir
    path = new_output_dir(spark, "channel_summaries")
    R.add_channel_summaries(_snap(spark, base), path)
    return R.channel_retention(spark, path)


def keyword_lift(spark: SparkSession, base: str, keywords: DataFrame | None = None) -> DataFrame:
    """How often videos that mention a keyword trend; by default for every tag in use."""
    from chartlake.plans.keywords import keyword_lift as lift
    videos = FE.with_clean_text(L.labelled_training_rows(_snap(spark, base), FE.TEXT_SOURCES))
    return lift(materialize(videos.select("video_id", "combined_text", "video_tags", "will_trend"), "video_texts"), keywords)


def model_report(spark: SparkSession, base: str) -> DataFrame:
    """Whether the trained model's probabilities hold on the test part, overall and by band, country and category."""
    from chartlake.plans.evaluation import model_report as report
    _path, result = _trained(spark, base)
    return report(result.test_scores.join(result.frame.select("video_id", "country", "video_category_id"), "video_id"))


def _as_job(fn):
    """Run ``fn`` with the session settings jobs rely on (UTC instants, ANSI
    arithmetic, adaptive execution) and a resolved work folder."""
    @functools.wraps(fn)
    def run(spark: SparkSession, base: str, *args, **kwargs):
        apply_conf(spark)
        ensure_work_dir(spark, create=True)
        return fn(spark, base, *args, **kwargs)
    return run


for _name, _fn in list(globals().items()):
    if (not _name.startswith("_") and callable(_fn) and getattr(_fn, "__module__", None) == __name__):
        globals()[_name] = _as_job(_fn)
del _name, _fn
