"""DuckDB reference queries for the chart jobs."""

from playatlas.plans.shared_sql import (
    APP_TAGS,
    APPS_WITH_REVENUE,
    PASSES_FILTER,
    IS_RELEASED,
    REVENUE,
)

_SEGMENTS = f"""{APPS_WITH_REVENUE}, {APP_TAGS},
segments AS (
    SELECT 'all' AS segment, appid, revenue FROM earning
    UNION ALL
    SELECT tagid::VARCHAR, appid, revenue FROM earning JOIN app_tags USING (appid) WHERE tagid IN (1091588, 5432)
)"""

_DECILES = "quantile_cont(revenue::DOUBLE, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])"

_PCT = "unnest(range(0, 101, 10))::INT"

_GRID_CELL = """
    ((date_trunc('week', day)::DATE - date_trunc('week', date_trunc('year', day))::DATE) // 7)::INT AS week,
    (isodow(day) - 1)::INT AS weekday"""

REVENUE_CURVE = f"""
WITH {_SEGMENTS}
SELECT segment, appid, row_number() OVER (PARTITION BY segment ORDER BY revenue, appid) - 1 AS position,
    revenue AS revenue_estimate
FROM segments
"""

REVENUE_DECILES = f"""
WITH {_SEGMENTS}
SELECT segment, pct, pct * (n - 1) / 100 AS position, revenue_estimate
FROM (
    SELECT segment, count(*) AS n, {_PCT} AS pct, unnest({_DECILES}) AS revenue_estimate FROM segments GROUP BY segment
)
"""

REVENUE_DECILES_BY_FILTER = f"""
WITH {APPS_WITH_REVENUE}, {APP_TAGS}
SELECT filter_id, {_PCT} AS pct, subtitle, count(*) AS n_apps, unnest({_DECILES}) AS revenue_estimate
FROM tag_filters f, earning a
WHERE {PASSES_FILTER}
GROUP BY filter_id, subtitle
"""

CATALOG_VALUE_BOUNDS = f"""
SELECT min(reviews.total_reviews) AS min_reviews, max(reviews.total_reviews) AS max_reviews,
    min({REVENUE}) FILTER (price > 0) AS min_revenue, max({REVENUE}) FILTER (price > 0) AS max_revenue,
    min(year(release_date)::INT) FILTER ({IS_RELEASED}) AS first_year,
    max(year(release_date)::INT) FILTER ({IS_RELEASED}) AS last_year
FROM apps
"""

DAILY_RELEASES = f"SELECT release_date::DATE AS day, count(*) AS releases FROM apps WHERE {IS_RELEASED} GROUP BY ALL"

RELEASE_CALENDAR = f"""
SELECT day, year(day)::INT AS year, {_GRID_CELL}, releases,
    releases / max(releases) OVER (PARTITION BY year(day)) AS value
FROM ({DAILY_RELEASES})
WHERE year(day) >= 2010
"""

RELEASE_CALENDAR_MERGED = f"""
SELECT day, {_GRID_CELL}, count(*) AS releases
FROM (SELECT strftime(release_date, '2000-%m-%d')::DATE AS day FROM apps WHERE {IS_RELEASED})
GROUP BY day
"""

REVIEW_HISTOGRAM = """
SELECT bin, bin::BIGINT * 500 AS lo, lo + 500 AS hi, count(*) AS n_apps
FROM (SELECT least(reviews.total_reviews // 500, 199) AS bin FROM apps WHERE reviews.total_reviews BETWEEN 0 AND 100000)
GROUP BY bin
"""

REVIEW_HEATMAP_LINEAR = """
SELECT least(reviews.total_reviews * 99 // 10000, 98) AS x_bin, least(reviews.percent_positive, 99) AS y_bin,
    count(*) AS n_apps
FROM apps
WHERE reviews.total_reviews BETWEEN 100 AND 10000 AND reviews.percent_positive BETWEEN 0 AND 100
GROUP BY ALL
"""

REVIEW_HEATMAP_LOG = """
WITH counts AS (SELECT reviews.total_reviews AS n, reviews.percent_positive AS pct, max(n) OVER () AS top FROM apps)
SELECT list_max([k FOR k IN range(99) IF 10 * (top / 10) ** (k / 99) <= n + 1e-9])::INT AS x_bin,
    least(pct, 99) AS y_bin, count(*) AS n_apps
FROM counts
WHERE top > 10 AND n >= 10 AND pct BETWEEN 0 AND 100
GROUP BY ALL
"""
