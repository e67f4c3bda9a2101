"""Reference SQL (DuckDB dialect) for the dashboard figures with no filter
chosen ('All' for country and category), used to check them."""

from chartlake.plans.labels_sql import COUNTS_DESC_SQL, TIE_BREAK_SQL
from chartlake.schema import COUNTRY_CODES, SNAPSHOT_COLUMNS

_COLS = ", ".join(SNAPSHOT_COLUMNS)

#: Country-name order of the export files.
_RANK = ("COALESCE(NULLIF(list_position(['AU','CA','IN','IE','NZ','SG','ZA','GB','US'], "
         "video_trending_country), 0), 10)")

UNIQUE_VIDEOS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {_RANK} ASC,
         video_trending_country ASC NULLS LAST, video_trending_date ASC NULLS LAST,
         {COUNTS_DESC_SQL}, {TIE_BREAK_SQL}) AS rn
  FROM trending_snapshots) WHERE rn = 1
"""

DASHBOARD_FILTER_SQL = f"SELECT {_COLS} FROM trending_snapshots"

SNAPSHOT_SCAN_SQL = (f"SELECT {_COLS} FROM trending_snapshots WHERE video_trending_country IN "
                     f"({', '.join(repr(c) for c in COUNTRY_CODES)})")

FILTER_OPTIONS_SQL = """
SELECT DISTINCT 'country' AS filter, video_trending_country AS value FROM trending_snapshots
WHERE video_trending_country IS NOT NULL
UNION
SELECT DISTINCT 'category', video_category_id FROM trending_snapshots WHERE video_category_id IS NOT NULL
"""

KPI_CARDS_SQL = f"""
SELECT count(*) AS trending_videos, avg(video_view_count) AS avg_views, avg(video_like_count) AS avg_likes,
       count(DISTINCT channel_title) AS unique_channels FROM ({UNIQUE_VIDEOS_SQL})
"""

CATEGORY_COUNTS_SQL = f"""
SELECT video_category_id, count(*) AS videos FROM ({UNIQUE_VIDEOS_SQL})
WHERE video_category_id IS NOT NULL GROUP BY 1
"""

CATEGORY_COUNTS_ALL_SQL = """
SELECT video_category_id, count(*) AS rows FROM trending_snapshots
WHERE video_category_id IS NOT NULL GROUP BY 1
"""

COUNTRY_COUNTS_SQL = f"""
SELECT video_trending_country, count(*) AS videos FROM ({UNIQUE_VIDEOS_SQL})
WHERE video_trending_country IS NOT NULL GROUP BY 1
"""

CATEGORY_SHARE_SQL = f"""
SELECT video_category_id, count(*) AS videos, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({UNIQUE_VIDEOS_SQL}) WHERE video_category_id IS NOT NULL GROUP BY 1
"""

CATEGORY_SHARE_TOP8_SQL = """
WITH c AS (SELECT video_category_id, count(*) AS rows FROM trending_snapshots
           WHERE video_category_id IS NOT NULL GROUP BY 1),
     r AS (SELECT row_number() OVER (ORDER BY rows DESC, video_category_id ASC) AS rank, * FROM c)
SELECT CAST(rank AS INTEGER) AS rank, video_category_id, rows,
       100.0 * rows / sum(rows) OVER () AS share_pct FROM r WHERE rank <= 8
"""

TOP_CHANNELS_SQL = f"""
WITH c AS (SELECT channel_title, count(*) AS videos FROM ({UNIQUE_VIDEOS_SQL})
           WHERE channel_title IS NOT NULL GROUP BY 1),
     r AS (SELECT row_number() OVER (ORDER BY videos DESC, channel_title ASC) AS rank, * FROM c)
SELECT CAST(rank AS INTEGER) AS rank, channel_title, videos FROM r WHERE rank <= 10
"""

TOP_CHANNELS_ALL_SQL = """
WITH c AS (SELECT channel_title, count(*) AS rows FROM trending_snapshots
           WHERE channel_title IS NOT NULL GROUP BY 1),
     r AS (SELECT row_number() OVER (ORDER BY rows DESC, channel_title ASC) AS rank, * FROM c)
SELECT CAST(rank AS INTEGER) AS rank, channel_title, rows FROM r WHERE rank <= 10
"""

TRENDING_TIMELINE_SQL = """
SELECT video_trending_date, count(*) AS rows FROM trending_snapshots GROUP BY 1
"""

CATEGORY_COUNTRY_MATRIX_SQL = f"""
SELECT video_category_id, {", ".join(f"count(*) FILTER (WHERE video_trending_country = '{c}') AS {c}"
                                     for c in COUNTRY_CODES)}
FROM trending_snapshots WHERE video_category_id IS NOT NULL AND video_trending_country IS NOT NULL
GROUP BY 1
"""

VIEWS_HISTOGRAM_SQL = f"""
WITH u AS (SELECT CAST(video_view_count AS DOUBLE) AS x FROM ({UNIQUE_VIDEOS_SQL})
           WHERE video_view_count IS NOT NULL),
     s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 40.0 AS w FROM u),
     b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(CAST(floor((u.x - s.lo) / s.w) AS BIGINT), 39) END AS bin
           FROM u, s),
     c AS (SELECT bin, count(*) AS videos FROM b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * s.w AS bin_start,
       CASE WHEN g.bin = 39 THEN s.hi ELSE s.lo + (g.bin + 1) * s.w END AS bin_end,
       COALESCE(c.videos, 0) AS videos
FROM (SELECT range AS bin FROM range(40)) g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin
"""

VIEWS_LIKES_GRID_SQL = f"""
WITH u AS (SELECT video_trending_country, CAST(video_view_count AS DOUBLE) AS v,
                  CAST(video_like_count AS DOUBLE) AS l
           FROM ({UNIQUE_VIDEOS_SQL}) WHERE video_view_count IS NOT NULL AND video_like_count IS NOT NULL),
     s AS (SELECT min(v) AS vlo, (max(v) - min(v)) / 20.0 AS vw, min(l) AS llo, (max(l) - min(l)) / 20.0 AS lw FROM u)
SELECT video_trending_country,
       CAST(CASE WHEN vw = 0 THEN 0 ELSE least(floor((v - vlo) / vw), 19) END AS INTEGER) AS view_bin,
       CAST(CASE WHEN lw = 0 THEN 0 ELSE least(floor((l - llo) / lw), 19) END AS INTEGER) AS like_bin,
       count(*) AS videos
FROM u, s GROUP BY 1, 2, 3
"""

DATE_NORMALIZE_SQL = """
SELECT video_id, video_trending_country, CAST(timezone('UTC', video_published_at) AS DATE) AS published_day,
       video_trending_date AS trending_day FROM trending_snapshots
"""

APPROX_UNIQUE_CHANNELS_EXACT_SQL = """
SELECT video_trending_country, video_trending_date, count(DISTINCT channel_id) AS channels
FROM trending_snapshots GROUP BY 1, 2
"""

TREND_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT video_id, video_trending_country, video_trending_date FROM trending_snapshots
           WHERE video_trending_country IS NOT NULL),
     i AS (SELECT *, video_trending_date - CAST(row_number() OVER (PARTITION BY video_id, video_trending_country
                                                ORDER BY video_trending_date) AS INTEGER) AS island FROM d)
SELECT video_id, video_trending_country AS country, min(video_trending_date) AS streak_start,
       max(video_trending_date) AS streak_end, count(*) AS days
FROM i GROUP BY video_id, video_trending_country, island
"""

CROSS_COUNTRY_REACH_SQL = """
SELECT video_id, count(DISTINCT video_trending_country) AS countries,
       min(video_trending_date) AS first_trending_date, max(video_trending_date) AS last_trending_date,
       CAST(datediff('day', min(video_trending_date), max(video_trending_date)) AS INTEGER) AS span_days
FROM trending_snapshots GROUP BY video_id
"""

PUBLISH_TO_TREND_LAG_SQL = """
WITH f AS (SELECT video_id, video_trending_country, min(video_trending_date) AS first_day,
                  min(video_published_at) AS published_at, min(video_category_id) AS video_category_id
           FROM trending_snapshots WHERE video_trending_country IS NOT NULL GROUP BY 1, 2),
     l AS (SELECT video_category_id,
                  (epoch_us(CAST(first_day AS TIMESTAMPTZ)) - epoch_us(published_at)) / 3.6e9 AS lag_hours
           FROM f WHERE video_category_id IS NOT NULL)
SELECT video_category_id, count(*) AS videos, quantile_cont(lag_hours, 0.25) AS q1,
       quantile_cont(lag_hours, 0.5) AS median, quantile_cont(lag_hours, 0.75) AS q3
FROM l GROUP BY 1
"""

CHANNEL_CHART_SHARE_SQL = """
WITH r AS (SELECT channel_id, video_trending_country, strftime(video_trending_date, '%Y-%m') AS month
           FROM trending_snapshots WHERE video_trending_country IS NOT NULL)
SELECT channel_id, video_trending_country AS country, month, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY video_trending_country, month) AS share
FROM r GROUP BY 1, 2, 3
"""
