"""Reference SQL (DuckDB dialect) for the label plans, used to check them.

Each constant computes one result over tables registered as views under
their stored names (``trending_snapshots`` ...).  Row order is not part of
the comparison; columns and values are.
"""

from chartlake.schema import SNAPSHOT_COLUMNS

_REST = [c for c in SNAPSHOT_COLUMNS if c != "video_id"]

#: Full tie-break after the explicit ordering: every other column, ascending, nulls last.
TIE_BREAK_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in _REST)

#: Counts descending, nulls last.
COUNTS_DESC_SQL = ("video_view_count DESC NULLS LAST, video_like_count DESC NULLS LAST, "
                   "video_comment_count DESC NULLS LAST")

#: First appearance per video outside Singapore.
TRAINING_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY video_trending_date ASC NULLS LAST,
         video_trending_country ASC NULLS LAST, {COUNTS_DESC_SQL}, {TIE_BREAK_SQL}) AS rn
  FROM trending_snapshots WHERE video_trending_country <> 'SG') WHERE rn = 1
"""

FIRST_APPEARANCE_SQL = f"""
SELECT {", ".join(SNAPSHOT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY video_trending_date ASC NULLS LAST,
         video_trending_country ASC NULLS LAST, {COUNTS_DESC_SQL}, {TIE_BREAK_SQL}) AS rn
  FROM trending_snapshots) WHERE rn = 1
"""


def _medians(source: str) -> str:
    return f"""
SELECT video_trending_country AS country,
       median(video_view_count)::DOUBLE AS median_views,
       median(video_like_count)::DOUBLE AS median_likes,
       median(video_comment_count)::DOUBLE AS median_comments
FROM ({source}) WHERE video_trending_country IS NOT NULL GROUP BY 1
"""


def _thresholds(source: str) -> str:
    return f"""
WITH m AS ({_medians(source)})
SELECT country, median_views / (SELECT median_views FROM m WHERE country = 'IN') * 100000.0 AS view_threshold,
       median_likes AS like_threshold, median_comments AS comment_threshold FROM m
"""


def _labelled(source: str) -> str:
    return f"""
WITH th AS ({_thresholds(source)})
SELECT s.*, CAST(COALESCE(s.video_view_count >= th.view_threshold
                          AND s.video_like_count >= th.like_threshold
                          AND s.video_comment_count >= th.comment_threshold, FALSE) AS INTEGER) AS will_trend
FROM ({source}) s LEFT JOIN th ON s.video_trending_country = th.country
"""


COUNTRY_MEDIANS_SQL = _medians("SELECT * FROM trending_snapshots")

COUNTRY_VIEW_THRESHOLD_SQL = _thresholds("SELECT * FROM trending_snapshots")

WILL_TREND_LABEL_SQL = f"""
SELECT video_id, video_trending_country AS country, video_trending_date, video_view_count,
       video_like_count, video_comment_count, will_trend
FROM ({_labelled("SELECT * FROM trending_snapshots")})
"""

RATE_BY_COUNTRY_SQL = f"""
SELECT video_trending_country AS country, count(*) AS rows, avg(will_trend) AS trend_rate
FROM ({_labelled("SELECT * FROM trending_snapshots")}) WHERE video_trending_country IS NOT NULL GROUP BY 1
"""

LABEL_WRITEBACK_SQL = f"""
WITH l AS ({_labelled("SELECT * FROM trending_snapshots")}),
     k AS (SELECT video_id, video_trending_country, max(will_trend) AS will_trend FROM l GROUP BY 1, 2)
SELECT s.*, k.will_trend FROM trending_snapshots s
LEFT JOIN k ON s.video_id = k.video_id AND s.video_trending_country = k.video_trending_country
"""

LABEL_JOB_SQL = f"""
SELECT video_id, video_trending_country AS country, max(will_trend) AS will_trend
FROM ({_labelled("SELECT * FROM trending_snapshots")}) GROUP BY 1, 2
"""

LABELLED_TRAINING_ROWS_SQL = _labelled(TRAINING_ROWS_SQL)

TRAINING_LABELS_SQL = f"""
SELECT video_id, video_trending_country AS country, video_trending_date, will_trend
FROM ({LABELLED_TRAINING_ROWS_SQL})
"""

RATE_BY_CATEGORY_SQL = f"""
SELECT video_category_id, count(*) AS videos, avg(will_trend) AS trend_rate
FROM ({LABELLED_TRAINING_ROWS_SQL}) WHERE video_category_id IS NOT NULL GROUP BY 1
"""

CLASS_BALANCE_SQL = f"""
SELECT will_trend, count(*) AS videos, count(*) / sum(count(*)) OVER () AS share
FROM ({LABELLED_TRAINING_ROWS_SQL}) GROUP BY 1
"""

LABEL_SCAN_SQL = """
SELECT video_id, video_trending_country AS country, video_view_count, video_like_count, video_comment_count
FROM trending_snapshots
"""

CATEGORY_RATE_BY_COUNTRY_SQL = f"""
SELECT video_category_id, video_trending_country AS country, count(*) AS videos, avg(will_trend) AS trend_rate
FROM ({LABELLED_TRAINING_ROWS_SQL}) WHERE video_category_id IS NOT NULL GROUP BY 1, 2
"""
