"""DuckDB reference queries for the crawl jobs."""

from playatlas.plans.shared_sql import (
    IS_REVIEW_FILE,
    LANDED_APPS,
    PAGES,
    json_boolean,
    json_elements,
    json_integer,
    json_text,
    json_time,
)

EXPORT_APP_LIST = f"""
SELECT {json_integer("appid")} AS appid, nullif({json_text("name")}, '') AS name,
    {json_integer("last_modified")} AS last_modified, {json_integer("price_change_number")} AS price_change_number
FROM {json_elements("app_list_pages", "payload", "$.response.apps")}
"""

_BATCHES_OF_WANTED = """
SELECT batch_no, list(appid ORDER BY line_no) AS appids, appids[1] || '-' || appids[-1] || '.json' AS file_name
FROM (SELECT *, (row_number() OVER (ORDER BY line_no) - 1) // 100 AS batch_no FROM wanted WHERE appid IS NOT NULL)
GROUP BY batch_no
"""

PLAN_STORE_ITEM_BATCHES = f"WITH wanted AS (FROM app_list) {_BATCHES_OF_WANTED}"

PREPARE_CRAWLS = f"""
WITH listing AS (
    SELECT row_number() OVER (ORDER BY page_no, position) AS entry_no, {json_integer("appid")} AS appid
    FROM {json_elements("app_list_pages", "payload", "$.response.apps")}
),
work AS (
    SELECT entry_no, appid, (row_number() OVER (ORDER BY entry_no) - 1) // 100 AS batch_no,
        a.reviews.total_reviews AS expected_reviews, entry_no = min(entry_no) OVER (PARTITION BY appid) AS is_first
    FROM listing LEFT JOIN apps a USING (appid)
    WHERE appid IS NOT NULL
)
SELECT entry_no, appid, batch_no,
    arg_min(appid, entry_no) OVER batch || '-' || arg_max(appid, entry_no) OVER batch || '.json' AS item_file,
    expected_reviews,
    coalesce(sum(expected_reviews) FILTER (is_first) OVER (ORDER BY entry_no), 0)::BIGINT AS reviews_so_far
FROM work
WINDOW batch AS (PARTITION BY batch_no)
"""

RESUME_CATALOG_CRAWL = f"""
WITH {LANDED_APPS},
wanted AS (SELECT appid, min(line_no) AS line_no FROM app_list ANTI JOIN landed_apps USING (appid) GROUP BY appid)
{_BATCHES_OF_WANTED}
"""

APP_LIST_CHANGES = f"""
WITH stored AS (SELECT appid, max(last_modified) AS old_modified FROM app_list WHERE appid IS NOT NULL GROUP BY ALL),
fresh AS (
    SELECT appid, max(last_modified) AS new_modified FROM ({EXPORT_APP_LIST}) WHERE appid IS NOT NULL GROUP BY ALL
)
SELECT appid,
    CASE WHEN stored.appid IS NULL THEN 'added' WHEN fresh.appid IS NULL THEN 'removed' ELSE 'modified' END AS status,
    old_modified, new_modified
FROM stored FULL JOIN fresh USING (appid)
WHERE stored.appid IS NULL OR fresh.appid IS NULL OR old_modified IS DISTINCT FROM new_modified
"""

TOTAL_REVIEWS_TO_CRAWL = """
SELECT 'all' AS scope, count(*) AS n_apps, sum(reviews.total_reviews)::BIGINT AS total_reviews FROM apps
UNION ALL
SELECT 'listed', count(*), sum(reviews.total_reviews)::BIGINT FROM apps SEMI JOIN app_list USING (appid)
"""

FLATTEN_REVIEW_PAGES = f"""
SELECT appid, page_no, position, fetched_at, {json_integer("recommendationid")} AS recommendationid,
    {json_integer("author.steamid")} AS steamid, {json_boolean("voted_up")} AS voted_up,
    {json_text("review")} AS review, {json_time("timestamp_updated")} AS timestamp_updated
FROM {json_elements("(SELECT DISTINCT * FROM review_pages)", "payload", "$.reviews")}
"""

ASSEMBLE_REVIEW_FILES = f"""
WITH {PAGES},
readable AS (
    SELECT appid, count(*) AS n_pages, arg_max(next_cursor, page_no) AS next_cursor,
        arg_max(next_cursor = sent_cursor, page_no) AS complete, flatten(list(records ORDER BY page_no)) AS records
    FROM pages WHERE next_cursor IS NOT NULL GROUP BY appid
)
SELECT appid, appid || CASE WHEN complete THEN '.json' ELSE '-failed.json' END AS file_name,
    coalesce(n_pages, 0) AS n_pages, coalesce(len(records), 0) AS n_reviews,
    coalesce(list_transform(records, lambda record: {json_integer("recommendationid")}), []) AS recommendationids,
    CASE WHEN complete THEN NULL ELSE coalesce(next_cursor, '*') END AS resume_cursor
FROM (SELECT DISTINCT appid FROM pages) LEFT JOIN readable USING (appid)
"""

LAND_AND_LOAD_REVIEWS = f"""
WITH files AS ({ASSEMBLE_REVIEW_FILES}),
loaded AS (SELECT file_name, unnest(recommendationids) AS recommendationid FROM files WHERE resume_cursor IS NULL),
winners AS (
    SELECT min(file_name) AS file_name FROM loaded ANTI JOIN reviews USING (recommendationid)
    WHERE recommendationid IS NOT NULL GROUP BY recommendationid
)
SELECT appid, file_name, n_reviews AS n_landed, coalesce(n_read - n_valid, 0) AS n_rejected,
    coalesce(n_won, 0) AS n_inserted, coalesce(n_valid, 0) - n_inserted AS n_duplicate,
    coalesce(n_given, 0) + n_inserted AS n_stored
FROM files
LEFT JOIN (
    SELECT file_name, count(*) AS n_read, count(recommendationid) AS n_valid FROM loaded GROUP BY ALL
) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n_won FROM winners GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT appid, count(*) AS n_given FROM reviews GROUP BY ALL) USING (appid)
"""

AUDIT_REVIEW_FILES = rf"""
WITH named AS (
    SELECT *, {IS_REVIEW_FILE} AS finished, regexp_full_match(file_name, '[0-9]+-failed\.json') AS failed,
        CASE WHEN failed AND regexp_matches(body, '\n\n')
            THEN regexp_extract(body, '(?s)^(.*)\n\n(.*)$', ['head', 'tail']) END AS halves,
        try_cast(CASE WHEN finished THEN body ELSE halves['head'] END AS JSON) AS document,
        CASE WHEN json_type(document) = 'ARRAY' THEN json_array_length(document)::BIGINT END AS n_reviews
    FROM review_files
)
SELECT file_name,
    CASE WHEN finished OR failed THEN try_cast(regexp_extract(file_name, '[0-9]+') AS BIGINT) END AS appid,
    CASE WHEN failed THEN 'failed' WHEN NOT finished THEN 'ignored' WHEN n_reviews IS NULL THEN 'corrupt' ELSE 'ok' END
        AS status,
    n_reviews, halves['tail'] AS resume_cursor
FROM named
"""

RESUME_REVIEW_CRAWL = f"""
WITH audit AS ({AUDIT_REVIEW_FILES})
SELECT l.appid, coalesce(status, 'missing') AS reason,
    EXISTS (FROM review_files f WHERE f.file_name = l.appid || '-failed.json') AS has_failed_file,
    a.reviews.total_reviews AS expected_reviews
FROM (SELECT DISTINCT appid FROM app_list WHERE appid IS NOT NULL) l
LEFT JOIN audit ON audit.file_name = l.appid || '.json'
LEFT JOIN apps a ON a.appid = l.appid
WHERE status IS DISTINCT FROM 'ok'
"""

CRAWL_COVERAGE = """
SELECT appid, a.reviews.total_reviews AS store_reviews, coalesce(n, 0) AS loaded_reviews,
    CASE WHEN store_reviews > 0 THEN loaded_reviews / store_reviews END AS coverage,
    CASE WHEN a.appid IS NULL THEN 'not_in_catalog' WHEN store_reviews IS NULL THEN 'unknown'
        WHEN loaded_reviews >= store_reviews THEN 'complete' WHEN loaded_reviews = 0 THEN 'not_started'
        ELSE 'incomplete' END AS status
FROM apps a FULL JOIN (SELECT appid, count(*) AS n FROM reviews GROUP BY appid) USING (appid)
"""
