"""Model features of the training rows.

Training rows are each video's first chart appearance outside Singapore,
labelled against thresholds computed on those rows.  Features are row-local
column expressions except two learned values (the 0.995 clip bounds of the
per-video ratios), which are exact quantiles read back as scalar subqueries.
Keyword lexicons are a small fixed dimension table; its words are read once
to build the flag expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions import numeric as N
from chartlake.functions import text as X
from chartlake.operators.distributions import (box_statistics, describe, equal_width_histogram,
                                               pairwise_correlations)
from chartlake.operators.quantiles import exact_quantiles, long_format, wide_quantiles
from chartlake.plans.labels import country_thresholds, labelled_training_rows, training_rows, with_labels
from chartlake.schema import FEATURE_FRAME_COLUMNS, LEXICON_FLAGS, NUMERIC_FEATURES, SIGNAL_COLUMNS
from chartlake.session import materialize, new_output_dir

CLIP_QUANTILE = 0.995

#: Snapshot columns behind each family of features.
RATIO_SOURCES = ["channel_view_count", "channel_subscriber_count", "channel_video_count"]
NUMERIC_SOURCES = [*RATIO_SOURCES, "video_duration"]
TEXT_SOURCES = ["video_title", "video_description", "video_tags", "channel_title"]
FEATURE_SOURCES = [*NUMERIC_SOURCES, *TEXT_SOURCES, "video_category_id"]


def lexicon_words(lexicon: DataFrame) -> dict[str, list[str]]:
    """Words of each lexicon (all languages together), read once.

    The lexicon is a dimension table that people write; it does not grow with
    the snapshots.
    """
    rows = lexicon.select(F.lower(F.col("lexicon")).alias("lexicon"), "word").distinct().collect()
    out: dict[str, list[str]] = {name: [] for name in LEXICON_FLAGS}
    for r in rows:
        if r["lexicon"] in out and r["word"]:
            out[r["lexicon"]].append(r["word"])
    return {k: sorted(set(v)) for k, v in out.items()}


def with_clean_text(rows: DataFrame, cleaner=X.clean_training) -> DataFrame:
    """Cleaned title, description, tags (commas as spaces) and channel title,
    plus the combined text."""
    out = rows.withColumns({
        "clean_title": cleaner("video_title"),
        "clean_description": cleaner("video_description"),
        "clean_tags": cleaner(X.tags_as_words("video_tags")),
        "clean_channel": cleaner("channel_title"),
    })
    return out.withColumn("combined_text", X.combined_text(
        F.col("clean_channel"), F.col("clean_title"), F.col("clean_description"), F.col("clean_tags")))


def with_lexicon_flags(rows: DataFrame, words: dict[str, list[str]], whole_word: bool,
                       text_col: str = "combined_text") -> DataFrame:
    """The four keyword flags on ``text_col``, whole-word or substring."""
    match = X.any_whole_word if whole_word else X.any_substring
    return rows.withColumns({flag: match(F.col(text_col), words.get(name, []))
                             for name, flag in LEXICON_FLAGS.items()})


def with_title_signals(rows: DataFrame, title_col: str = "video_title") -> DataFrame:
    """Digit, question-mark and exclamation flags of the raw title."""
    return rows.withColumns({
        "has_number_in_title": X.has_digit(title_col),
        "has_question_mark": X.has_char(title_col, "?"),
        "has_exclamation": X.has_char(title_col, "!"),
    })


def with_ratios(rows: DataFrame) -> DataFrame:
    """Per-video channel ratios (null divisor -> null, never infinity)."""
    return rows.withColumns({
        "views_per_video": N.per_item("channel_view_count", "channel_video_count"),
        "subs_per_video": N.per_item("channel_subscriber_count", "channel_video_count"),
        "views_per_subscriber": N.safe_ratio("channel_view_count", "channel_subscriber_count"),
        "engagement_efficiency": N.safe_ratio(
            "channel_view_count",
            F.col("channel_video_count").cast("double") * F.col("channel_subscriber_count").cast("double")),
    })


def clip_values(rows_with_ratios: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One row: the exact 0.995 quantiles of views and subscribers per video."""
    long = long_format(rows_with_ratios.withColumn("__g", F.lit(0)), ["__g"],
                       ["views_per_video", "subs_per_video"], "series", "value")
    q = wide_quantiles(long, ["__g", "series"], "value", {"q": CLIP_QUANTILE}, accuracy)
    return q.groupBy("__g").agg(
        F.max(F.when(F.col("series") == "views_per_video", F.col("q"))).alias("q_vpv"),
        F.max(F.when(F.col("series") == "subs_per_video", F.col("q"))).alias("q_spv"),
    ).drop("__g")


def with_numeric_features(rows: DataFrame, q_vpv, q_spv) -> DataFrame:
    """Log, authority, clipped-ratio, legacy and bucket features.

    ``q_vpv`` and ``q_spv`` are columns (scalar subqueries or literals).
    """
    r = with_ratios(rows)
    return r.withColumns({
        "log_video_count": N.log1p_nonneg("channel_video_count"),
        "log_view_count": N.log1p_nonneg("channel_view_count"),
        "log_subscriber_count": N.log1p_nonneg("channel_subscriber_count"),
        "channel_authority": N.channel_authority("channel_view_count", "channel_subscriber_count"),
        "log_video_duration_sec": N.log1p_nonneg("video_duration"),
        "views_per_video_log": N.log1p_nonneg(N.clip_upper("views_per_video", q_vpv)),
        "subs_per_video_log": N.log1p_nonneg(N.clip_upper("subs_per_video", q_spv)),
        "log_views_per_video_raw": N.log1p_nonneg("views_per_video"),
        "legacy_channel": N.legacy_channel("channel_video_count", "channel_subscriber_count"),
        "video_volume_bucket": N.volume_bucket_training("channel_video_count"),
        "serving_bucket": N.volume_bucket_serving("channel_video_count"),
    })


def complete_numeric(rows: DataFrame) -> DataFrame:
    """Rows whose six numeric features are all finite."""
    cond = F.lit(True)
    for c in NUMERIC_FEATURES:
        v = F.col(c)
        cond = cond & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return rows.where(cond)


#: Group name of the global ratio quantiles in the training statistics.
_ALL_ROWS = "*"


def training_statistics(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Both learned statistics of the training rows in one exact-quantile pass,
    stored once: per-country medians of the three counts and the global 0.995
    quantiles of the two per-video ratios.

    Columns: grp (country code, or '*' for all rows), series, prob, quantile.
    """
    r = with_ratios(rows)
    counts = long_format(r.where(F.col("video_trending_country").isNotNull())
                         .withColumn("grp", F.col("video_trending_country")),
                         ["grp"], ["video_view_count", "video_like_count", "video_comment_count"])
    ratios = long_format(r.withColumn("grp", F.lit(_ALL_ROWS)), ["grp"], ["views_per_video", "subs_per_video"])
    q = exact_quantiles(counts.unionByName(ratios), ["grp", "series"], "value", [0.5, CLIP_QUANTILE], accuracy)
    return materialize(q.select("grp", "series", "prob", "quantile"), "training_statistics")


def medians_from(stats: DataFrame) -> DataFrame:
    """Per-country medians (country, median_views, median_likes, median_comments)."""
    m = stats.where((F.col("grp") != _ALL_ROWS) & (F.col("prob") == 0.5))
    names = {"median_views": "video_view_count", "median_likes": "video_like_count",
             "median_comments": "video_comment_count"}
    return m.groupBy(F.col("grp").alias("country")).agg(*[
        F.max(F.when(F.col("series") == src, F.col("quantile"))).alias(name) for name, src in names.items()])


def stored_clip_bounds(stats: DataFrame) -> tuple[float, float]:
    """The two clip bounds as numbers (for saving with a model)."""
    q = {r["series"]: r["quantile"] for r in stats.where(
        (F.col("grp") == _ALL_ROWS) & (F.col("prob") == CLIP_QUANTILE)).select("series", "quantile").collect()}
    return float(q["views_per_video"]), float(q["subs_per_video"])


def clip_bound(stats: DataFrame, series: str):
    """The stored 0.995 quantile of a ratio, as a scalar subquery."""
    return stats.where((F.col("grp") == _ALL_ROWS) & (F.col("series") == series)
                       & (F.col("prob") == CLIP_QUANTILE)).select("quantile").scalar()


def numeric_training_rows(snapshots: DataFrame, labelled: bool = False,
                          rows: DataFrame | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Training rows with every numeric feature (before dropping incomplete ones).

    ``rows`` and ``stats`` may be given when already stored (training rows and
    their :func:`training_statistics`).
    """
    rows = rows if rows is not None else training_rows(snapshots, NUMERIC_SOURCES)
    stats = stats if stats is not None else training_statistics(rows)
    if labelled:
        rows = with_labels(rows, country_thresholds(medians_from(stats)))
    return with_numeric_features(rows, clip_bound(stats, "views_per_video"), clip_bound(stats, "subs_per_video"))


def feature_rows(snapshots: DataFrame, lexicon_words_: dict[str, list[str]],
                 rows: DataFrame | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Labelled training rows with all features (incomplete numeric rows dropped)."""
    rows = rows if rows is not None else training_rows(snapshots, FEATURE_SOURCES)
    rows = complete_numeric(numeric_training_rows(snapshots, labelled=True, rows=rows, stats=stats))
    rows = with_clean_text(rows)
    rows = with_lexicon_flags(rows, lexicon_words_, whole_word=True)
    rows = with_title_signals(rows)
    return rows.withColumns({
        "title_description_overlap_ratio": X.overlap_ratio("clean_title", "clean_description"),
        "country": F.col("video_trending_country"),
    })


def feature_frame(snapshots: DataFrame, lexicon: DataFrame,
                  rows: DataFrame | None = None, stats: DataFrame | None = None) -> DataFrame:
    """The 23-column model input per training video, labels included."""
    rows = feature_rows(snapshots, lexicon_words(lexicon), rows=rows, stats=stats)
    return rows.select(
        *[c for c in FEATURE_FRAME_COLUMNS
          if c not in ("channel_title", "video_title", "video_description", "video_tags")],
        F.col("clean_channel").alias("channel_title"), F.col("clean_title").alias("video_title"),
        F.col("clean_description").alias("video_description"), F.col("clean_tags").alias("video_tags"),
    ).select(*FEATURE_FRAME_COLUMNS)


def write_feature_table(spark: SparkSession, frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize the feature frame as a table and read it back.

    Training reads the frame many times; the written table cuts the lineage
    so that every model fit starts from stored rows.
    """
    out = path or new_output_dir(spark, "feature_frame")
    frame.write.mode("error").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reports


def channel_ratios(snapshots: DataFrame) -> DataFrame:
    """Per-video channel ratios of each training row."""
    return with_ratios(training_rows(snapshots, RATIO_SOURCES)).select(
        "video_id", "views_per_video", "subs_per_video", "views_per_subscriber", "engagement_efficiency")


def clip_values_report(snapshots: DataFrame) -> DataFrame:
    """The two learned clip bounds (one row)."""
    return clip_values(with_ratios(training_rows(snapshots, RATIO_SOURCES)))


def clipped_ratios(snapshots: DataFrame) -> DataFrame:
    """Per-video ratios clipped at the learned bounds, log-scaled."""
    return numeric_training_rows(snapshots).select("video_id", "views_per_video_log", "subs_per_video_log")


def log_features(snapshots: DataFrame) -> DataFrame:
    """Log-scaled channel counts, authority and duration of each training row."""
    return numeric_training_rows(snapshots).select(
        "video_id", "log_video_count", "log_view_count", "log_subscriber_count",
        "channel_authority", "log_video_duration_sec")


def channel_buckets(snapshots: DataFrame) -> DataFrame:
    """Legacy flag and video-volume buckets (training and serving edges)."""
    rows = training_rows(snapshots, RATIO_SOURCES)
    return rows.select(
        "video_id",
        N.legacy_channel("channel_video_count", "channel_subscriber_count").alias("legacy_channel"),
        N.volume_bucket_training("channel_video_count").alias("video_volume_bucket"),
        N.volume_bucket_serving("channel_video_count").alias("serving_bucket"))


def numeric_clean(snapshots: DataFrame) -> DataFrame:
    """Training rows whose six numeric features are all finite."""
    return complete_numeric(numeric_training_rows(snapshots)).select("video_id", *NUMERIC_FEATURES)


def describe_numeric(snapshots: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles, max of each numeric feature."""
    rows = numeric_training_rows(snapshots)
    long = long_format(rows, [], NUMERIC_FEATURES, "feature", "value")
    return describe(long, ["feature"], "value").orderBy("feature")


def clean_text_report(snapshots: DataFrame) -> DataFrame:
    """The four text columns of each training row, cleaned for training."""
    rows = with_clean_text(training_rows(snapshots, TEXT_SOURCES))
    return rows.select("video_id", F.col("clean_title").alias("video_title"),
                       F.col("clean_description").alias("video_description"),
                       F.col("clean_tags").alias("video_tags"),
                       F.col("clean_channel").alias("channel_title"))


def combined_text_report(snapshots: DataFrame) -> DataFrame:
    """The combined text of each training row."""
    return with_clean_text(training_rows(snapshots, TEXT_SOURCES)).select("video_id", "combined_text")


def lexicon_flags_report(snapshots: DataFrame, lexicon: DataFrame, whole_word: bool) -> DataFrame:
    """The four keyword flags of each training row (whole-word or substring)."""
    rows = with_lexicon_flags(with_clean_text(training_rows(snapshots, TEXT_SOURCES)), lexicon_words(lexicon), whole_word)
    return rows.select("video_id", *LEXICON_FLAGS.values())


def title_signals(snapshots: DataFrame) -> DataFrame:
    """Digit, question-mark and exclamation flags of raw training titles."""
    return with_title_signals(training_rows(snapshots, ["video_title"])).select(
        "video_id", "has_number_in_title", "has_question_mark", "has_exclamation")


def title_desc_overlap(snapshots: DataFrame) -> DataFrame:
    """Share of each training title's distinct words found in its description."""
    rows = with_clean_text(training_rows(snapshots, TEXT_SOURCES))
    return rows.select("video_id", X.overlap_ratio("clean_title", "clean_description")
                       .alias("title_description_overlap_ratio"))


def length_box_by_label(snapshots: DataFrame) -> DataFrame:
    """Box statistics of cleaned title and description lengths per label."""
    rows = with_clean_text(labelled_training_rows(snapshots, TEXT_SOURCES)).select(
        "will_trend", F.char_length("clean_title").alias("title"),
        F.char_length("clean_description").alias("description"))
    long = long_format(rows, ["will_trend"], ["title", "description"], "field", "value")
    return box_statistics(long, ["field", "will_trend"], "value").orderBy("field", "will_trend")


def rate_by_signals(snapshots: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Videos and trend rate for every combination of the eight signals."""
    rows = labelled_training_rows(snapshots, [*TEXT_SOURCES, *RATIO_SOURCES])
    rows = with_lexicon_flags(with_clean_text(rows), lexicon_words(lexicon), whole_word=False)
    rows = with_title_signals(rows).withColumn(
        "legacy_channel", N.legacy_channel("channel_video_count", "channel_subscriber_count"))
    return (rows.groupBy(*SIGNAL_COLUMNS)
            .agg(F.count(F.lit(1)).alias("videos"), F.avg("will_trend").alias("trend_rate"))
            .orderBy(*SIGNAL_COLUMNS))


def feature_histograms(frame: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins of each numeric feature of the frame."""
    long = long_format(frame, [], NUMERIC_FEATURES, "feature", "value")
    return equal_width_histogram(long, ["feature"], "value", bins).orderBy("feature", "bin")


def hist_by_label(frame: DataFrame, bins: int = 40) -> DataFrame:
    """Per-class density histograms with edges per class."""
    long = long_format(frame, ["will_trend"], NUMERIC_FEATURES, "feature", "value")
    return equal_width_histogram(long, ["feature", "will_trend"], "value", bins, density=True) \
        .orderBy("feature", "will_trend", "bin")


def box_stats(frame_rows: DataFrame) -> DataFrame:
    """Box statistics of the numeric features and of raw log views per video."""
    series = [*NUMERIC_FEATURES, "log_views_per_video_raw"]
    long = long_format(frame_rows, [], series, "series", "value")
    return box_statistics(long, ["series"], "value").orderBy("series")


def corr_matrix(frame: DataFrame) -> DataFrame:
    """Pearson correlations of the numeric features and the label."""
    return pairwise_correlations(frame, [*NUMERIC_FEATURES, "will_trend"]).orderBy("x", "y")


def scaler_stats(frame: DataFrame) -> DataFrame:
    """Mean and population standard deviation of numeric features and signals."""
    feats = [*NUMERIC_FEATURES, *SIGNAL_COLUMNS]
    long = long_format(frame, [], feats, "feature", "value")
    return (long.where(F.col("value").isNotNull()).groupBy("feature")
            .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
            .withColumn("divisor", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))
            .orderBy("feature"))
