"""DuckDB SQL fragments shared by several ``sql`` modules."""

IS_RELEASED = "release_date::DATE <= DATE '2025-12-31'"

REVENUE = "(price::DECIMAL(23, 2) * reviews.total_reviews * 24.5)::DECIMAL(27, 3)"

APPS_WITH_REVENUE = f"""earning AS (
    SELECT *, {REVENUE} AS revenue FROM apps WHERE price > 0 AND reviews.total_reviews IS NOT NULL
)"""

APP_TAGS = """app_tags AS (
    SELECT appid, tag.tagid, max(tag.weight) AS weight
    FROM (SELECT appid, unnest(tagids) AS tag FROM apps)
    WHERE tag.tagid IS NOT NULL
    GROUP BY ALL
)"""

IDENTIFIED_REVIEWS = "identified AS (SELECT *, author.steamid AS steamid FROM reviews WHERE author.steamid <> 0)"

UPVOTE_RATIO = "count(*) FILTER (voted_up) / nullif(count(voted_up), 0)"

PASSES_FILTER = """
    (SELECT count(*) FROM app_tags t WHERE t.appid = a.appid AND list_contains(f.whitelist, t.tagid))
        = coalesce(len(f.whitelist), 0)
    AND NOT EXISTS (FROM app_tags t WHERE t.appid = a.appid AND list_contains(f.blacklist, t.tagid))"""

IS_REVIEW_FILE = r"regexp_full_match(file_name, '[0-9]+\.json')"


def pair_table_sql(reviews: str) -> str:
    """Return SQL that builds the app pair table from a relation with one ``(appid, steamid)`` row per review."""
    return f"""(
        WITH audiences AS (SELECT DISTINCT appid, steamid, count(*) OVER (PARTITION BY appid) AS n FROM {reviews})
        SELECT x.appid AS appid1, y.appid AS appid2, x.n AS reviews1, y.n AS reviews2, count(*) AS shared_reviewers
        FROM audiences x JOIN audiences y USING (steamid)
        WHERE x.appid < y.appid
        GROUP BY ALL
    )"""


PAIRS = f"""pairs AS {pair_table_sql("(SELECT appid, author.steamid FROM reviews)")},
scored AS (SELECT *, shared_reviewers / (reviews1 + reviews2 - shared_reviewers) AS jaccard FROM pairs)"""

LINKS = f"""{PAIRS},
links AS (FROM scored WHERE jaccard > 0.1),
arcs AS (
    SELECT appid1 AS appid, appid2 AS other, * FROM links UNION ALL SELECT appid2, appid1, * FROM links
)"""


def similarity_metrics_sql(shared: str, size1: str, size2: str) -> str:
    """Return SQL for the Jaccard, Dice, overlap and cosine similarity columns."""
    return f"""{shared} / ({size1} + {size2} - {shared}) AS jaccard, 2 * {shared} / ({size1} + {size2}) AS dice,
        {shared} / least({size1}, {size2}) AS overlap, {shared} / sqrt({size1} * {size2}) AS cosine"""


def json_elements(documents: str, column: str, path: str) -> str:
    """Return SQL that explodes each valid document's array at ``path`` into ``position`` and ``record`` columns."""
    return f"""(
        SELECT * EXCLUDE (records), unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS position
        FROM (
            SELECT * EXCLUDE ({column}), json_extract(try_cast({column} AS JSON), '{path}[*]') AS records FROM {documents}
        )
    )"""


def json_text(path: str, record: str = "record") -> str:
    """Return SQL that extracts a JSON value as a string."""
    return f"json_extract_string({record}, '$.{path}')"


def json_integer(path: str, sql_type: str = "BIGINT", record: str = "record") -> str:
    """Return SQL that extracts a quoted or unquoted JSON integer."""
    text = json_text(path, record)
    return f"(CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS {sql_type}) END)"


def json_integer_or_zero(path: str, sql_type: str = "INT") -> str:
    """Return SQL that extracts a JSON integer, defaulting to 0 if the key is missing."""
    return f"(CASE WHEN json_exists(record, '$.{path}') THEN {json_integer(path, sql_type)} ELSE 0 END)"


def json_boolean(path: str) -> str:
    """Return SQL that extracts a JSON boolean."""
    return f"(CASE {json_text(path)} WHEN 'true' THEN true WHEN 'false' THEN false END)"


def json_time(path: str) -> str:
    """Return SQL that converts a JSON value in epoch seconds to a timestamp."""
    return f"make_timestamp({json_integer(path)} * 1000000)"


def _company_names(role: str) -> str:
    companies = f"json_extract(record, '$.basic_info.{role}[*]')"
    return f"list_transform({companies}, lambda company: {json_text('name', 'company')}) AS {role}"


LANDED_TAGS = f"""landed_tags AS (
    SELECT file_name, position, {json_integer("tagid")} AS tagid, {json_text("name")} AS tagname
    FROM {json_elements("tag_list_files", "body", "$.response.tags")}
)"""

LANDED_APPS = f"""landed_items AS (
    SELECT file_name, position, {json_integer("appid")} AS appid, {json_text("name")} AS name,
        struct_pack(
            total_reviews := {json_integer_or_zero("reviews.summary_filtered.review_count")},
            percent_positive := {json_integer_or_zero("reviews.summary_filtered.percent_positive")},
            review_score := {json_integer_or_zero("reviews.summary_filtered.review_score")}
        ) AS reviews,
        nullif({json_time("release.steam_release_date")}, TIMESTAMP '1970-01-01') AS release_date,
        list_transform(json_extract(record, '$.tags[*]'), lambda tag: struct_pack(
            tagid := {json_integer("tagid", record="tag")}, weight := {json_integer("weight", "INT", "tag")}
        )) AS tagids,
        {_company_names("publishers")},
        {_company_names("developers")},
        ({json_integer_or_zero("best_purchase_option.final_price_in_cents")} * 0.01)::DECIMAL(12, 2) AS price
    FROM {json_elements("store_item_files WHERE file_name LIKE '%.json'", "body", "$.response.store_items")}
),
landed_apps AS (
    FROM landed_items WHERE appid IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY file_name DESC, position DESC) = 1
)"""

REVIEW_FIELDS = f"""
    {json_integer("recommendationid")} AS recommendationid,
    struct_pack(
        steamid := coalesce({json_integer("author.steamid")}, 0),
        num_games_owned := {json_integer("author.num_games_owned", "INT")},
        num_reviews := {json_integer("author.num_reviews", "INT")},
        playtime_forever := {json_integer("author.playtime_forever", "INT")},
        playtime_last_two_weeks := {json_integer("author.playtime_last_two_weeks", "INT")},
        playtime_at_review := {json_integer("author.playtime_at_review", "INT")},
        last_played := {json_time("author.last_played")}
    ) AS author,
    {json_text("review")} AS review,
    {json_time("timestamp_created")} AS timestamp_created,
    {json_time("timestamp_updated")} AS timestamp_updated,
    {json_boolean("voted_up")} AS voted_up,
    {json_integer("votes_funny")} AS votes_funny,
    try_cast({json_text("weighted_vote_score")} AS DECIMAL(38, 20)) AS weighted_vote_score,
    {json_integer("comment_count", "INT")} AS comment_count,
    {json_boolean("steam_purchase")} AS steam_purchase,
    {json_boolean("received_for_free")} AS received_for_free,
    {json_boolean("written_during_early_access")} AS written_during_early_access,
    {json_boolean("primarily_steam_deck")} AS primarily_steam_deck"""

LANDED_REVIEWS = f"""landed_reviews AS (
    SELECT file_name, position, try_cast(replace(file_name, '.json', '') AS BIGINT) AS appid, {REVIEW_FIELDS}
    FROM {json_elements(f"review_files WHERE {IS_REVIEW_FILE}", "body", "$")}
)"""

LOADED_REVIEWS = f"""{LANDED_REVIEWS},
loaded_reviews AS (
    SELECT * EXCLUDE (file_name, position)
    FROM (FROM reviews UNION ALL BY NAME FROM landed_reviews)
    WHERE recommendationid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recommendationid ORDER BY file_name NULLS FIRST, position) = 1
)"""

PAGES = f"""pages AS (
    SELECT *, {json_text("cursor", "document")} AS next_cursor,
        CASE WHEN next_cursor IS NOT NULL THEN json_extract(document, '$.reviews[*]') END AS records
    FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS document FROM review_pages)
)"""
