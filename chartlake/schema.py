"""Table schemas and fixed domain values.

The snapshot table has 28 columns in the order below; one row is one video
seen in one country's chart on one day.  The natural key
``(video_id, video_trending_country, video_trending_date)`` is not enforced by
the stored history, so every job states how it treats repeated keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Snapshot columns in table order, with their Spark types.
SNAPSHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("video_id", T.StringType()),
    ("video_published_at", T.TimestampType()),
    ("video_trending_date", T.DateType()),
    ("channel_id", T.StringType()),
    ("channel_title", T.StringType()),
    ("channel_description", T.StringType()),
    ("channel_custom_url", T.StringType()),
    ("channel_published_at", T.TimestampType()),
    ("channel_country", T.StringType()),
    ("video_title", T.StringType()),
    ("video_description", T.StringType()),
    ("video_default_thumbnail", T.StringType()),
    ("video_category_id", T.StringType()),
    ("video_tags", T.StringType()),
    ("video_duration", T.LongType()),
    ("video_dimension", T.StringType()),
    ("video_definition", T.StringType()),
    ("video_licensed_content", T.BooleanType()),
    ("video_view_count", T.LongType()),
    ("video_like_count", T.LongType()),
    ("video_comment_count", T.LongType()),
    ("channel_view_count", T.LongType()),
    ("channel_subscriber_count", T.LongType()),
    ("channel_have_hidden_subscribers", T.BooleanType()),
    ("channel_video_count", T.LongType()),
    ("channel_localized_title", T.StringType()),
    ("channel_localized_description", T.StringType()),
    ("video_trending_country", T.StringType()),
]

SNAPSHOT_COLUMNS: list[str] = [name for name, _ in SNAPSHOT_FIELDS]

SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS])

NATURAL_KEY = ["video_id", "video_trending_country", "video_trending_date"]

COUNT_COLUMNS = ["video_view_count", "video_like_count", "video_comment_count"]

#: Country codes of the nine charts, alphabetical by code.
COUNTRY_CODES = ["AU", "CA", "GB", "IE", "IN", "NZ", "SG", "US", "ZA"]

#: The nine charts ordered by country name, the order of the export files:
#: Australia, Canada, India, Ireland, New Zealand, Singapore, South Africa,
#: United Kingdom, United States.
COUNTRY_NAME_ORDER = ["AU", "CA", "IN", "IE", "NZ", "SG", "ZA", "GB", "US"]

#: Country names used in export file names.
COUNTRY_NAMES = {
    "AU": "Australia", "CA": "Canada", "IN": "India", "IE": "Ireland",
    "NZ": "New Zealand", "SG": "Singapore", "ZA": "South Africa",
    "GB": "United Kingdom", "US": "United States",
}

#: The country whose median views scale every view threshold, and the
#: number of views its threshold is pinned to.
BASE_COUNTRY = "IN"
BASE_VIEWS = 100_000.0

#: Country left out of the training rows.
TRAINING_EXCLUDED_COUNTRY = "SG"

#: Nested schema of a landed trending video item (counts arrive as text).
VIDEO_ITEM_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("request_country", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("channelId", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("categoryId", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("thumbnails", T.StructType([
            T.StructField("default", T.StructType([T.StructField("url", T.StringType())])),
        ])),
    ])),
    T.StructField("contentDetails", T.StructType([
        T.StructField("duration", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("definition", T.StringType()),
        T.StructField("licensedContent", T.BooleanType()),
    ])),
    T.StructField("statistics", T.StructType([
        T.StructField("viewCount", T.StringType()),
        T.StructField("likeCount", T.StringType()),
        T.StructField("commentCount", T.StringType()),
    ])),
])

#: Nested schema of a landed channel item.
CHANNEL_ITEM_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("request_country", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("customUrl", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("localized", T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("description", T.StringType()),
        ])),
    ])),
    T.StructField("statistics", T.StructType([
        T.StructField("viewCount", T.StringType()),
        T.StructField("subscriberCount", T.StringType()),
        T.StructField("videoCount", T.StringType()),
        T.StructField("hiddenSubscriberCount", T.BooleanType()),
    ])),
])

#: Form fields of a scoring request.
SCORING_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("video_title", T.StringType()),
    T.StructField("video_description", T.StringType()),
    T.StructField("video_tags", T.StringType()),
    T.StructField("channel_title", T.StringType()),
    T.StructField("video_category_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("video_duration_sec", T.DoubleType()),
    T.StructField("channel_subscriber_count", T.LongType()),
    T.StructField("channel_video_count", T.LongType()),
    T.StructField("channel_view_count", T.LongType()),
])

#: The six numeric model features, in model order.
NUMERIC_FEATURES = [
    "log_video_duration_sec", "log_subscriber_count", "log_view_count",
    "channel_authority", "views_per_video_log", "subs_per_video_log",
]

#: The four keyword lexicons and the flag each one sets.
LEXICON_FLAGS = {
    "urgency": "has_urgency",
    "hype": "has_hype",
    "official": "has_official_words",
    "emotion": "has_emotion",
}

#: The eight binary signals of the signals ("psychology") model.
SIGNAL_COLUMNS = [
    "has_urgency", "has_hype", "has_official_words", "has_emotion",
    "has_number_in_title", "has_question_mark", "has_exclamation", "legacy_channel",
]

#: Columns of the model input frame, in order.
FEATURE_FRAME_COLUMNS = [
    "video_id", *NUMERIC_FEATURES, "legacy_channel", "video_volume_bucket",
    "has_urgency", "has_hype", "has_official_words", "has_emotion",
    "has_number_in_title", "has_question_mark", "has_exclamation",
    "title_description_overlap_ratio", "channel_title", "video_title",
    "video_description", "video_category_id", "video_tags", "country", "will_trend",
]
