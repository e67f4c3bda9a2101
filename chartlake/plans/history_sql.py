"""Reference SQL of the jobs that keep summaries of the history."""

#: Medians over the rows of each day and the 27 days before it.
THRESHOLD_HISTORY_SQL = """
WITH r AS (SELECT video_trending_country AS country, CAST(video_trending_date AS DATE) AS day, video_view_count AS v,
                  video_like_count AS l, video_comment_count AS c FROM trending_snapshots),
d AS (SELECT DISTINCT day FROM r),
m AS (SELECT r.country, d.day, count(*) AS rows, median(v) AS v, median(l) AS l, median(c) AS c
      FROM d JOIN r ON r.day BETWEEN d.day - 27 AND d.day GROUP BY r.country, d.day)
SELECT m.country, m.day, m.rows, CAST(m.v / nullif(b.v, 0) * 100000 AS DOUBLE) AS view_threshold,
       CAST(m.l AS DOUBLE) AS like_threshold, CAST(m.c AS DOUBLE) AS comment_threshold
FROM m LEFT JOIN m b ON b.day = m.day AND b.country = 'IN'
WHERE (m.country, m.day) IN (SELECT country, day FROM r)
"""

#: Distinct channels per month and filter, exactly counted.
CHANNEL_RETENTION_SQL = """
WITH r AS (SELECT DISTINCT CAST(date_trunc('month', video_trending_date) AS DATE) AS month, channel_id,
                  unnest(CASE WHEN video_trending_country = 'All' THEN ['All'] ELSE [video_trending_country, 'All'] END) AS country,
                  video_category_id AS code FROM trending_snapshots),
f AS (SELECT DISTINCT month, channel_id, country,
             unnest(CASE WHEN code IS NULL OR code = 'All' THEN ['All'] ELSE [code, 'All'] END) AS category FROM r)
SELECT a.month, a.country, a.category, count(*) AS channels, count(b.channel_id) AS returning_channels
FROM f a LEFT JOIN f b ON b.month = a.month - INTERVAL 1 MONTH AND b.channel_id = a.channel_id AND b.country = a.country AND b.category = a.category
GROUP BY a.month, a.country, a.category
"""
