"""Reference SQL (DuckDB dialect) for the ingest plans."""

_ISO = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$"


def _part(col: str, i: int) -> str:
    return f"COALESCE(TRY_CAST(NULLIF(regexp_extract({col}, '{_ISO}', {i}), '') AS BIGINT), 0)"


def _seconds(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{_ISO}') AND {col} <> 'P' AND NOT ends_with({col}, 'T') "
            f"THEN {_part(col, 1)} * 86400 + {_part(col, 2)} * 3600 + {_part(col, 3)} * 60 + {_part(col, 4)} END")


DURATION_SECONDS_SQL = f"""
SELECT landing_id, contentDetails.duration AS duration_text,
       {_seconds("contentDetails.duration")} AS duration_seconds
FROM video_payloads
"""

LATE_LANDING_COUNTS_SQL = """
SELECT run_date, upper(trim(request_country)) AS country, count(*) AS items,
       sum(CASE WHEN CAST(timezone('UTC', landed_at) AS DATE) > run_date THEN 1 ELSE 0 END) AS late_items,
       max((epoch_us(landed_at) - epoch_us(CAST(run_date AS TIMESTAMP))) / 3.6e9) AS max_delay_hours
FROM video_payloads GROUP BY 1, 2
"""


def _count(col: str) -> str:
    return (f"COALESCE(CASE WHEN regexp_matches(trim({col}), '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST(trim({col}) AS BIGINT) END, 0)")


CHANNEL_LOOKUP_SQL = f"""
SELECT id AS channel_id, snippet.title AS channel_title, snippet.description AS channel_description,
       snippet.customUrl AS channel_custom_url, TRY_CAST(snippet.publishedAt AS TIMESTAMPTZ) AS channel_published_at,
       snippet.country AS channel_country, snippet.localized.title AS channel_localized_title,
       snippet.localized.description AS channel_localized_description,
       {_count("statistics.viewCount")} AS channel_view_count,
       {_count("statistics.subscriberCount")} AS channel_subscriber_count,
       {_count("statistics.videoCount")} AS channel_video_count,
       COALESCE(statistics.hiddenSubscriberCount, FALSE) AS channel_have_hidden_subscribers,
       run_date AS last_run_date
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, landing_id DESC) AS rn
      FROM channel_payloads) WHERE rn = 1
"""

CHANNEL_GROWTH_SQL = f"""
WITH c AS (SELECT id, run_date, landed_at, landing_id,
                  {_count("statistics.subscriberCount")} AS subs, {_count("statistics.viewCount")} AS views
           FROM channel_payloads),
     f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at, landing_id) AS rn FROM c)
           WHERE rn = 1),
     l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, landing_id DESC) AS rn
           FROM c) WHERE rn = 1)
SELECT f.id AS channel_id, f.run_date AS first_run_date, l.run_date AS last_run_date,
       l.subs - f.subs AS subscriber_change, l.views - f.views AS view_change
FROM f JOIN l ON f.id = l.id
"""
