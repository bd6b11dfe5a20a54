"""DuckDB SQL equivalents of the review reports."""

from playatlas.plans.shared_sql import APP_TAGS, IDENTIFIED_REVIEWS, UPVOTE_RATIO

APP_RATING_RANK = """
WITH scores AS (
    SELECT appid, count(*) AS n, count(*) FILTER (voted_up) AS n_up, n_up / n AS p, 1.96::DOUBLE AS z,
        CASE WHEN n_up = 0 THEN 0
            ELSE (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) END AS score
    FROM reviews WHERE voted_up IS NOT NULL GROUP BY appid
)
SELECT appid, n AS n_votes, n_up, score, row_number() OVER (ORDER BY round(score, 9) DESC, appid) AS rank FROM scores
"""

PLAYTIME_VS_VOTE = f"""
WITH votes AS (
    SELECT appid, voted_up, CASE WHEN author.playtime_at_review >= 0 THEN author.playtime_at_review END AS played,
        CASE WHEN played IS NULL THEN 'unknown' WHEN played < 120 THEN 'under_2h' WHEN played < 600 THEN 'under_10h'
            WHEN played < 3000 THEN 'under_50h' ELSE '50h_plus' END AS band,
        avg(voted_up::INT) OVER (PARTITION BY appid) AS app_up_share
    FROM reviews WHERE voted_up IS NOT NULL
)
SELECT appid, band, count(*) AS n_votes, {UPVOTE_RATIO} AS up_share, app_up_share, median(played::DOUBLE) AS median_minutes
FROM votes GROUP BY appid, band, app_up_share
"""

VOTES_BY_REVIEW_FLAGS = f"""
SELECT purchased, free_copy, early_access, handheld, count(*) AS n_reviews, count(DISTINCT appid) AS n_apps,
    {UPVOTE_RATIO} AS up_share
FROM reviews,
    unnest(['all', coalesce(steam_purchase::VARCHAR, 'unknown')]) AS p(purchased),
    unnest(['all', coalesce(received_for_free::VARCHAR, 'unknown')]) AS f(free_copy),
    unnest(['all', coalesce(written_during_early_access::VARCHAR, 'unknown')]) AS e(early_access),
    unnest(['all', coalesce(primarily_steam_deck::VARCHAR, 'unknown')]) AS h(handheld)
GROUP BY purchased, free_copy, early_access, handheld
"""

MOST_HELPFUL_REVIEWS = """
SELECT appid, voted_up,
    (row_number() OVER (
        PARTITION BY appid, voted_up ORDER BY weighted_vote_score DESC NULLS LAST, recommendationid
    ))::INT AS rank,
    recommendationid, weighted_vote_score, review
FROM reviews WHERE voted_up IS NOT NULL
QUALIFY rank <= 3
"""

MONTHLY_REVIEW_TREND = """
SELECT DISTINCT appid, month, count(*) OVER (PARTITION BY appid, month) AS n_reviews,
    count(*) OVER so_far AS total_so_far,
    avg(voted_up::INT) OVER (so_far RANGE INTERVAL 2 MONTH PRECEDING) AS recent_rating,
    avg(voted_up::INT) OVER so_far AS lifetime_rating
FROM (SELECT *, date_trunc('month', timestamp_created)::DATE AS month FROM reviews WHERE timestamp_created IS NOT NULL)
WINDOW so_far AS (PARTITION BY appid ORDER BY month)
"""

NEGATIVE_REVIEW_BURSTS = """
WITH daily AS (
    SELECT appid, timestamp_created::DATE AS day, count(*) AS n
    FROM reviews WHERE NOT voted_up AND timestamp_created IS NOT NULL GROUP BY ALL
),
bursts AS (
    FROM daily d
    WHERE n >= 5 AND 28 * n > 5 * (
        SELECT coalesce(sum(b.n), 0) FROM daily b WHERE b.appid = d.appid AND b.day BETWEEN d.day - 28 AND d.day - 1
    )
),
openings AS (FROM bursts d WHERE NOT EXISTS (FROM bursts b WHERE b.appid = d.appid AND b.day = d.day - 1))
SELECT b.appid, o.day AS first_day, max(b.day) AS last_day, sum(b.n)::BIGINT AS n_negative,
    first(b.day ORDER BY b.n DESC, b.day) AS peak_day
FROM bursts b ASOF JOIN openings o ON b.appid = o.appid AND b.day >= o.day
GROUP BY b.appid, o.day
"""

LAUNCH_REVIEW_CURVE = """
WITH weekly AS (
    SELECT year(release_date)::INT AS release_year,
        floor((timestamp_created::DATE - release_date::DATE) / 7)::INT AS week,
        count(*) AS n_reviews, count(DISTINCT appid) AS n_apps
    FROM reviews JOIN (SELECT appid, release_date FROM apps) USING (appid)
    WHERE timestamp_created IS NOT NULL AND release_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(n_reviews) OVER (PARTITION BY release_year ORDER BY week)
    / sum(n_reviews) OVER (PARTITION BY release_year) AS cumulative_share
FROM weekly
"""

REVIEWER_PROFILES = f"""
WITH {IDENTIFIED_REVIEWS}, {APP_TAGS},
owned AS (SELECT DISTINCT steamid, appid FROM identified),
activity AS (
    SELECT steamid, count(*) AS n_reviews, count(DISTINCT appid) AS n_apps, {UPVOTE_RATIO} AS up_share,
        min(timestamp_created) AS first_review, max(timestamp_created) AS last_review
    FROM identified GROUP BY steamid
),
worth AS (SELECT steamid, sum(price)::DECIMAL(22, 2) AS list_value FROM owned JOIN apps USING (appid) GROUP BY steamid),
favorites AS (
    SELECT steamid, tagid AS favorite_tagid FROM owned JOIN app_tags USING (appid) GROUP BY steamid, tagid
    QUALIFY row_number() OVER (PARTITION BY steamid ORDER BY count(*) DESC, tagid) = 1
)
FROM activity LEFT JOIN worth USING (steamid) LEFT JOIN favorites USING (steamid)
"""

REVIEWER_COHORTS = f"""
WITH {IDENTIFIED_REVIEWS},
active AS (
    SELECT DISTINCT steamid, year(timestamp_created)::INT AS year,
        min(year(timestamp_created)::INT) OVER (PARTITION BY steamid) AS cohort_year
    FROM identified WHERE timestamp_created IS NOT NULL
)
SELECT cohort_year, year - cohort_year AS years_since, count(*) AS n_active, cohort_size,
    count(*) / cohort_size AS retention
FROM active
JOIN (SELECT cohort_year, count(DISTINCT steamid) AS cohort_size FROM active GROUP BY ALL) USING (cohort_year)
GROUP BY cohort_year, year, cohort_size
"""

NEXT_REVIEWED_APP = f"""
WITH {IDENTIFIED_REVIEWS},
moves AS (
    SELECT appid AS from_appid,
        lead(appid) OVER (PARTITION BY steamid ORDER BY min(timestamp_created), appid) AS to_appid
    FROM identified WHERE timestamp_created IS NOT NULL GROUP BY steamid, appid
)
SELECT from_appid, to_appid, count(*) AS n_reviewers, count(*) / sum(count(*)) OVER (PARTITION BY from_appid) AS share
FROM moves WHERE to_appid IS NOT NULL GROUP BY from_appid, to_appid
"""
