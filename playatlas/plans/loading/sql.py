"""DuckDB SQL equivalents of the load job results."""

from playatlas.plans.shared_sql import (
    APP_TAGS,
    IS_REVIEW_FILE,
    LANDED_APPS,
    LANDED_REVIEWS,
    LANDED_TAGS,
    LOADED_REVIEWS,
    PAGES,
    REVIEW_FIELDS,
    json_elements,
    pair_table_sql,
)

LOAD_TAGS = f"""
WITH {LANDED_TAGS}
SELECT tagid, tagname
FROM (FROM store_tags UNION ALL BY NAME FROM landed_tags WHERE tagid IS NOT NULL AND tagname IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY tagid ORDER BY file_name DESC NULLS LAST, position DESC) = 1
"""

LOAD_APPS = f"""
WITH {LANDED_APPS}
FROM apps ANTI JOIN landed_apps USING (appid)
UNION ALL BY NAME
SELECT * EXCLUDE (file_name, position) FROM landed_apps
"""

LOAD_REVIEWS = f"WITH {LOADED_REVIEWS} FROM loaded_reviews"

LOAD_REVIEW_PAGES = f"""
WITH {PAGES},
finished AS (
    SELECT appid, appid || '.json' AS file_name, page_no, payload FROM pages WHERE next_cursor IS NOT NULL
    QUALIFY arg_max(next_cursor = sent_cursor, page_no) OVER (PARTITION BY appid)
),
crawled AS (
    SELECT file_name, page_no, position, appid, {REVIEW_FIELDS} FROM {json_elements("finished", "payload", "$.reviews")}
)
SELECT * EXCLUDE (file_name, page_no, position)
FROM (FROM reviews UNION ALL BY NAME FROM crawled)
WHERE recommendationid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recommendationid ORDER BY file_name NULLS FIRST, page_no, position) = 1
"""

LOAD_REJECTS = f"""
WITH {LANDED_TAGS}, {LANDED_APPS}, {LANDED_REVIEWS},
records AS (
    SELECT 'tag_list_files' AS source, file_name, position, tagid AS id, tagname AS name FROM landed_tags
    UNION ALL SELECT 'store_item_files', file_name, position, appid, name FROM landed_items
    UNION ALL SELECT 'review_files', file_name, position, recommendationid, '' FROM landed_reviews
),
bad_files AS (
    SELECT 'tag_list_files' AS source, file_name FROM tag_list_files WHERE NOT json_valid(body)
    UNION ALL
    SELECT 'store_item_files', file_name FROM store_item_files WHERE file_name LIKE '%.json' AND NOT json_valid(body)
    UNION ALL
    SELECT 'review_files', file_name FROM review_files
    WHERE {IS_REVIEW_FILE} AND json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'ARRAY'
)
SELECT source, file_name, position, CASE WHEN id IS NULL THEN 'bad_id' ELSE 'no_name' END AS reason
FROM records WHERE id IS NULL OR name IS NULL
UNION ALL
SELECT source, file_name, -1, 'bad_file' FROM bad_files
"""

REFRESH_ALL_TABLES = f"""
WITH all_apps AS ({LOAD_APPS}),
all_reviews AS ({LOAD_REVIEWS}),
pairs AS {pair_table_sql("(SELECT appid, author.steamid FROM all_reviews)")}
SELECT 'store_tags' AS output_name, count(*) AS n_rows FROM ({LOAD_TAGS})
UNION ALL SELECT 'apps', count(*) FROM all_apps
UNION ALL SELECT 'reviews', count(*) FROM all_reviews
UNION ALL SELECT 'app_shared_reviewers', count(*) FROM pairs
UNION ALL SELECT 'map_nodes', count(*) FROM all_apps WHERE appid < 500000
UNION ALL SELECT 'map_edges', count(*) FROM pairs WHERE appid2 < 500000 AND 11 * shared_reviewers > reviews1 + reviews2
"""

PREVIEW_LANDED_APPS = (
    f"WITH {LANDED_APPS} FROM landed_items WHERE appid IS NOT NULL AND name IS NOT NULL"
)

PREVIEW_LANDED_REVIEWS = f"""
WITH {LANDED_REVIEWS}
SELECT file_name, position, recommendationid, * EXCLUDE (file_name, position, recommendationid)
FROM landed_reviews WHERE recommendationid IS NOT NULL
"""

CATALOG_CHANGES = f"""
WITH {LANDED_APPS},
compared AS (
    SELECT appid, CASE WHEN o.appid IS NULL THEN 'new' ELSE 'changed' END AS status,
        o.name AS old_name, n.name AS new_name, o.price AS old_price, n.price AS new_price,
        o.reviews.total_reviews AS old_count, n.reviews.total_reviews AS new_count,
        coalesce(list_sort(list_distinct([tag.tagid FOR tag IN o.tagids])), []) AS old_tags,
        list_sort(list_distinct([tag.tagid FOR tag IN n.tagids])) AS new_tags
    FROM landed_apps n LEFT JOIN apps o USING (appid)
)
SELECT * EXCLUDE (old_tags, new_tags),
    [tag FOR tag IN new_tags IF NOT list_contains(old_tags, tag)] AS tags_added,
    [tag FOR tag IN old_tags IF NOT list_contains(new_tags, tag)] AS tags_removed
FROM compared
WHERE status = 'new' OR old_name IS DISTINCT FROM new_name OR old_price IS DISTINCT FROM new_price
    OR old_count IS DISTINCT FROM new_count OR old_tags <> new_tags
"""

MISSED_REVIEW_EDITS = f"""
WITH {LANDED_REVIEWS},
latest AS (
    FROM landed_reviews WHERE timestamp_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recommendationid ORDER BY timestamp_updated DESC, file_name, position) = 1
)
SELECT recommendationid, o.appid, o.timestamp_updated AS old_updated, n.timestamp_updated AS new_updated,
    o.voted_up AS old_voted_up, n.voted_up AS new_voted_up, coalesce(o.voted_up <> n.voted_up, false) AS vote_flipped,
    o.review IS DISTINCT FROM n.review AS text_changed
FROM reviews o JOIN latest n USING (recommendationid)
WHERE o.timestamp_updated < n.timestamp_updated
"""

TABLE_INTEGRITY_REPORT = f"""
WITH {APP_TAGS}
SELECT 'review_without_app' AS check_name, count(*) FILTER (appid NOT IN (SELECT appid FROM apps)) AS n_bad,
    count(*) AS n_rows
FROM reviews
UNION ALL
SELECT 'review_without_reviewer', count(*) FILTER (coalesce(author.steamid, 0) = 0), count(*) FROM reviews
UNION ALL
SELECT 'repeat_review', count(*) FILTER (steamid <> 0 AND nth > 1), count(*)
FROM (SELECT author.steamid, row_number() OVER (PARTITION BY author.steamid, appid) AS nth FROM reviews)
UNION ALL
SELECT 'updated_before_created', count(*) FILTER (timestamp_updated < timestamp_created), count(*) FROM reviews
UNION ALL
SELECT 'unknown_tag', count(*) FILTER (appid IN (SELECT appid FROM app_tags ANTI JOIN store_tags USING (tagid))),
    count(*)
FROM apps
UNION ALL
SELECT 'repeated_tag', count(*) FILTER (list_count(ids) > list_unique(ids)), count(*)
FROM (SELECT [tag.tagid FOR tag IN tagids] AS ids FROM apps)
UNION ALL
SELECT 'unused_tag', count(*) FILTER (tagid NOT IN (SELECT tagid FROM app_tags)), count(*) FROM store_tags
"""
