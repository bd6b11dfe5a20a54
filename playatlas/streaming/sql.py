"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from playatlas.plans.shared_sql import (
    APP_TAGS,
    IDENTIFIED_REVIEWS,
    LANDED_APPS,
    LINKS,
    PAGES,
    REVIEW_FIELDS,
    json_elements,
    json_integer,
)

STREAM_LOAD_REVIEWS = f"""
SELECT recommendationid, appid, author.steamid, review, voted_up, timestamp_created, fetched_at
FROM (
    SELECT appid, page_no, position, fetched_at, {REVIEW_FIELDS}
    FROM {json_elements("review_pages", "payload", "$.reviews")}
)
ANTI JOIN reviews USING (recommendationid)
WHERE recommendationid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recommendationid ORDER BY fetched_at, appid, page_no, position) = 1
"""

STREAM_UPSERT_APPS = f"""
WITH {LANDED_APPS}
SELECT appid, name, reviews.total_reviews, price, file_name FROM landed_apps
UNION ALL
SELECT appid, name, reviews.total_reviews, price, NULL FROM apps ANTI JOIN landed_apps USING (appid)
"""

STREAM_CRAWL_PROGRESS = f"""
WITH {PAGES}
SELECT appid, count(next_cursor) AS n_pages, count(*) - count(next_cursor) AS n_bad_pages,
    coalesce(sum(len(records)), 0)::BIGINT AS n_reviews,
    arg_min({json_integer("query_summary.total_reviews", record="document")}, page_no)
        FILTER (next_cursor IS NOT NULL) AS expected_reviews,
    coalesce(arg_max(next_cursor = sent_cursor, page_no), false) AS finished, max(fetched_at) AS last_fetched_at
FROM pages GROUP BY appid
"""

STREAM_DAILY_VOTES = """
SELECT appid, timestamp_created::DATE AS day, count(*) AS n_reviews, count(*) FILTER (voted_up) AS n_up,
    count(*) FILTER (NOT voted_up) AS n_down
FROM reviews WHERE timestamp_created IS NOT NULL GROUP BY ALL
"""

STREAM_TAG_ACTIVITY = f"""
WITH {APP_TAGS}
SELECT tagid, window_start, count(*) AS n_reviews, count(*) FILTER (voted_up) AS n_up
FROM (SELECT appid, voted_up, timestamp_created::DATE - unnest(range(28))::INT AS window_start FROM reviews)
JOIN app_tags USING (appid)
WHERE isodow(window_start) = 1
GROUP BY ALL
"""

STREAM_REVIEWER_SESSIONS = f"""
WITH {IDENTIFIED_REVIEWS},
paused AS (
    SELECT *, timestamp_created - INTERVAL 30 MINUTE > lag(timestamp_created) OVER in_order AS after_pause
    FROM identified WHERE timestamp_created IS NOT NULL
    WINDOW in_order AS (PARTITION BY steamid ORDER BY timestamp_created)
)
SELECT steamid, min(timestamp_created) AS session_start, max(timestamp_created) AS session_end, count(*) AS n_reviews,
    count(*) FILTER (NOT voted_up) AS n_down
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY steamid ORDER BY timestamp_created) AS no FROM paused)
GROUP BY steamid, no
"""

STREAM_MAP_LINKS = f"WITH {LINKS} FROM links"
