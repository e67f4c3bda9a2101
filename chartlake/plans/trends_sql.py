"""Reference SQL (DuckDB dialect) of the figures in :mod:`chartlake.plans.trends`."""

TREND_DECAY_SQL = """
WITH days AS (
  SELECT video_id, video_trending_country AS country, video_trending_date AS d,
         video_view_count AS views, video_like_count AS likes, video_comment_count AS comments
  FROM trending_snapshots
  QUALIFY row_number() OVER (
    PARTITION BY video_id, video_trending_country, video_trending_date
    ORDER BY video_view_count DESC NULLS LAST, video_like_count DESC NULLS LAST, video_comment_count DESC NULLS LAST) = 1)
SELECT video_id, country, CAST(date_diff('day', min(d) OVER w, d) AS INTEGER) AS day, views, likes, comments,
       views - lag(views) OVER w AS new_views, likes - lag(likes) OVER w AS new_likes,
       comments - lag(comments) OVER w AS new_comments
FROM days WINDOW w AS (PARTITION BY video_id, country ORDER BY d)
"""

COUNTRY_OVERLAP_SQL = """
WITH firsts AS (
  SELECT video_id, video_trending_country AS country, min(video_trending_date) AS day
  FROM trending_snapshots WHERE video_trending_country IS NOT NULL GROUP BY ALL),
totals AS (SELECT country, count(*) AS videos FROM firsts GROUP BY ALL),
shared AS (
  SELECT a.country AS country_a, b.country AS country_b, count(*) AS n, count_if(a.day < b.day) AS a_first,
         count_if(a.day > b.day) AS b_first, count_if(a.day IS NOT DISTINCT FROM b.day) AS same_day
  FROM firsts a JOIN firsts b ON a.video_id = b.video_id AND a.country < b.country GROUP BY ALL)
SELECT x.country AS country_a, y.country AS country_b, coalesce(n, 0) AS shared_videos,
       coalesce(n, 0) / (x.videos + y.videos - coalesce(n, 0)) AS overlap, coalesce(a_first, 0) AS a_first,
       coalesce(b_first, 0) AS b_first, coalesce(same_day, 0) AS same_day
FROM totals x JOIN totals y ON x.country < y.country
LEFT JOIN shared s ON s.country_a = x.country AND s.country_b = y.country
ORDER BY ALL
"""
