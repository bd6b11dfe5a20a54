"""Declared schemas for the stored tables and the store API's JSON responses."""

AUTHOR = """struct<steamid: bigint, num_games_owned: int, num_reviews: int, playtime_forever: int,
    playtime_last_two_weeks: int, playtime_at_review: int, last_played: timestamp_ntz>"""

WEIGHTED_TAGS = "array<struct<tagid: bigint, weight: int>>"

APP_LIST_ENTRY = (
    "appid bigint, name string, last_modified bigint, price_change_number bigint"
)

LANDED_FILE = "file_name string, body string"

TABLES = {
    "apps": f"""appid bigint, name string,
        reviews struct<total_reviews: int, percent_positive: int, review_score: int>,
        release_date timestamp_ntz, tagids {WEIGHTED_TAGS},
        publishers array<string>, developers array<string>, price decimal(12,2)""",
    "store_tags": "tagid bigint, tagname string",
    "reviews": f"""recommendationid bigint, appid bigint, author {AUTHOR}, review string,
        timestamp_created timestamp_ntz, timestamp_updated timestamp_ntz, voted_up boolean,
        votes_funny bigint, weighted_vote_score decimal(38,20), comment_count int, steam_purchase boolean,
        received_for_free boolean, written_during_early_access boolean, primarily_steam_deck boolean""",
    "tag_filters": "filter_id bigint, subtitle string, whitelist array<bigint>, blacklist array<bigint>",
    "app_list": f"line_no bigint, {APP_LIST_ENTRY}",
    "app_list_pages": "page_no bigint, payload string",
    "review_pages": "appid bigint, page_no int, sent_cursor string, fetched_at timestamp_ntz, payload string",
    "tag_list_files": LANDED_FILE,
    "store_item_files": LANDED_FILE,
    "review_files": LANDED_FILE,
}

# The API quotes numbers inconsistently, so raw leaf fields are read as strings and cast later. A field is a variant
# when a missing key must be distinguished from an explicit null, or when full numeric precision is required.
RAW_APP_LIST_ENTRY = "struct<appid: string, name: string, last_modified: string, price_change_number: string>"

RAW_TAG = "struct<tagid: string, name: string>"

RAW_STORE_ITEM = """struct<appid: string, name: string,
    reviews: struct<summary_filtered: struct<
        review_count: variant, percent_positive: variant, review_score: variant>>,
    release: struct<steam_release_date: string>,
    tags: array<variant>,
    basic_info: struct<publishers: array<variant>, developers: array<variant>>,
    best_purchase_option: struct<final_price_in_cents: variant>>"""

RAW_REVIEW = """struct<recommendationid: string,
    author: struct<steamid: string, num_games_owned: string, num_reviews: string, playtime_forever: string,
        playtime_last_two_weeks: string, playtime_at_review: string, last_played: string>,
    review: string, timestamp_created: string, timestamp_updated: string, voted_up: string,
    votes_funny: string, weighted_vote_score: variant, comment_count: string, steam_purchase: string,
    received_for_free: string, written_during_early_access: string, primarily_steam_deck: string>"""

RAW_PAGE = "struct<cursor: string, query_summary: struct<total_reviews: string>, reviews: {reviews}>"
