"""Reference SQL (DuckDB dialect) for the numeric training features."""

from chartlake.plans.labels_sql import TRAINING_ROWS_SQL

_RATIOS = f"""
SELECT *,
  CASE WHEN channel_video_count IS NOT NULL
       THEN channel_view_count::DOUBLE / greatest(channel_video_count, 1)::DOUBLE END AS views_per_video,
  CASE WHEN channel_video_count IS NOT NULL
       THEN channel_subscriber_count::DOUBLE / greatest(channel_video_count, 1)::DOUBLE END AS subs_per_video,
  channel_view_count::DOUBLE / NULLIF(channel_subscriber_count::DOUBLE, 0) AS views_per_subscriber,
  channel_view_count::DOUBLE / NULLIF(channel_video_count::DOUBLE * channel_subscriber_count::DOUBLE, 0)
    AS engagement_efficiency
FROM ({TRAINING_ROWS_SQL})
"""

CHANNEL_RATIOS_SQL = f"""
SELECT video_id, views_per_video, subs_per_video, views_per_subscriber, engagement_efficiency FROM ({_RATIOS})
"""

CLIP_VALUES_SQL = f"""
SELECT quantile_cont(views_per_video, 0.995) AS q_vpv, quantile_cont(subs_per_video, 0.995) AS q_spv
FROM ({_RATIOS})
"""


def _ln1p(x: str) -> str:
    return f"CASE WHEN ({x}) >= 0 THEN ln(1 + ({x})) END"


_NUMERIC = f"""
SELECT r.*,
  {_ln1p("channel_video_count")} AS log_video_count,
  {_ln1p("channel_view_count")} AS log_view_count,
  {_ln1p("channel_subscriber_count")} AS log_subscriber_count,
  ({_ln1p("channel_view_count")}) * ({_ln1p("channel_subscriber_count")}) AS channel_authority,
  {_ln1p("video_duration")} AS log_video_duration_sec,
  {_ln1p("CASE WHEN views_per_video IS NOT NULL THEN least(views_per_video, q.q_vpv) END")} AS views_per_video_log,
  {_ln1p("CASE WHEN subs_per_video IS NOT NULL THEN least(subs_per_video, q.q_spv) END")} AS subs_per_video_log
FROM ({_RATIOS}) r, ({CLIP_VALUES_SQL}) q
"""

CLIPPED_RATIOS_SQL = f"SELECT video_id, views_per_video_log, subs_per_video_log FROM ({_NUMERIC})"

LOG_FEATURES_SQL = f"""
SELECT video_id, log_video_count, log_view_count, log_subscriber_count, channel_authority, log_video_duration_sec
FROM ({_NUMERIC})
"""

NUMERIC_CLEAN_SQL = f"""
SELECT video_id, log_video_duration_sec, log_subscriber_count, log_view_count, channel_authority,
       views_per_video_log, subs_per_video_log FROM ({_NUMERIC})
WHERE log_video_duration_sec IS NOT NULL AND log_subscriber_count IS NOT NULL AND log_view_count IS NOT NULL
  AND channel_authority IS NOT NULL AND views_per_video_log IS NOT NULL AND subs_per_video_log IS NOT NULL
"""

CHANNEL_BUCKETS_SQL = f"""
SELECT video_id,
  CAST(COALESCE(channel_video_count > 5000 AND channel_subscriber_count > 500000, FALSE) AS INTEGER) AS legacy_channel,
  CAST(CASE WHEN channel_video_count IS NULL OR channel_video_count <= 200 THEN 0
            WHEN channel_video_count <= 1000 THEN 1 WHEN channel_video_count <= 5000 THEN 2 ELSE 3 END AS INTEGER)
    AS video_volume_bucket,
  CAST(CASE WHEN channel_video_count IS NULL OR channel_video_count < 200 THEN 0
            WHEN channel_video_count < 1000 THEN 1 WHEN channel_video_count < 5000 THEN 2 ELSE 3 END AS INTEGER)
    AS serving_bucket
FROM ({TRAINING_ROWS_SQL})
"""

TITLE_SIGNALS_SQL = f"""
SELECT video_id,
  CAST(regexp_matches(COALESCE(video_title, ''), '\\p{{Nd}}') AS INTEGER) AS has_number_in_title,
  CAST(contains(COALESCE(video_title, ''), '?') AS INTEGER) AS has_question_mark,
  CAST(contains(COALESCE(video_title, ''), '!') AS INTEGER) AS has_exclamation
FROM ({TRAINING_ROWS_SQL})
"""

