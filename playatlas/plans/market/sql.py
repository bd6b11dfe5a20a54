"""DuckDB SQL equivalents of the market reports."""

from playatlas.plans.shared_sql import (
    APP_TAGS,
    APPS_WITH_REVENUE,
    PASSES_FILTER,
    IS_RELEASED,
    REVENUE,
    similarity_metrics_sql,
)

TAG_FILTER_MATCHES = f"WITH {APP_TAGS} SELECT filter_id, appid FROM tag_filters f, apps a WHERE {PASSES_FILTER}"

TAG_MARKET_SUMMARY = f"""
WITH {APP_TAGS},
figures AS (
    SELECT appid, CASE WHEN price > 0 THEN {REVENUE} END AS revenue, reviews.percent_positive AS pct,
        CASE WHEN pct IS NOT NULL AND reviews.total_reviews > 0 THEN reviews.total_reviews::BIGINT END AS n_rated
    FROM apps
)
SELECT tagid, tagname, count(*) AS n_apps, count(revenue) AS n_paid, sum(revenue)::DECIMAL(37, 3) AS total_revenue,
    median(revenue::DOUBLE) AS median_revenue, sum(pct * n_rated) / sum(n_rated) AS percent_positive
FROM app_tags JOIN figures USING (appid) LEFT JOIN store_tags USING (tagid)
GROUP BY tagid, tagname
"""

TOP_APPS_PER_TAG = f"""
WITH {APP_TAGS}, {APPS_WITH_REVENUE}
SELECT tagid, (row_number() OVER (PARTITION BY tagid ORDER BY revenue DESC, appid))::INT AS rank, tagname, appid, name,
    revenue AS revenue_estimate
FROM earning JOIN app_tags USING (appid) JOIN store_tags USING (tagid)
QUALIFY rank <= 10
"""

TAG_COOCCURRENCE = f"""
WITH {APP_TAGS},
uses AS (SELECT appid, tagid, count(*) OVER (PARTITION BY tagid) AS n FROM app_tags)
SELECT *, {similarity_metrics_sql("shared_apps", "apps1", "apps2")}
FROM (
    SELECT x.tagid AS tagid1, y.tagid AS tagid2, x.n AS apps1, y.n AS apps2, count(*) AS shared_apps
    FROM uses x JOIN uses y ON x.appid = y.appid AND x.tagid < y.tagid
    GROUP BY ALL
)
"""

TAG_RELEASE_TRENDS = f"""
WITH {APP_TAGS},
released AS (
    SELECT appid, year(release_date)::INT AS year, count(*) OVER (PARTITION BY year(release_date)) AS n
    FROM apps WHERE {IS_RELEASED}
),
shares AS (
    SELECT tagid, year, count(*) AS releases, count(*) / n AS share
    FROM released JOIN app_tags USING (appid) GROUP BY tagid, year, n
)
SELECT s.*, CASE WHEN s.year - 1 IN (SELECT year FROM released) THEN coalesce(p.share, 0) END AS previous_share
FROM shares s LEFT JOIN shares p ON p.tagid = s.tagid AND p.year = s.year - 1
"""

PUBLISHER_PORTFOLIOS = f"""
SELECT publisher, count(*) AS n_apps, count(*) FILTER (list_contains(developers, publisher)) AS n_self_developed,
    list_unique([name FOR name IN flatten(list(developers)) IF name <> ''])::BIGINT AS n_developers,
    sum(revenue)::DECIMAL(37, 3) AS total_revenue,
    first(appid ORDER BY revenue DESC, appid) FILTER (revenue IS NOT NULL) AS top_appid,
    CASE WHEN total_revenue > 0 THEN max(revenue)::DOUBLE / total_revenue::DOUBLE END AS top_share
FROM (SELECT unnest(list_distinct(publishers)) AS publisher, appid, developers, {REVENUE} AS revenue FROM apps)
WHERE publisher <> ''
GROUP BY publisher
"""

REVENUE_CONCENTRATION = f"""
WITH {APPS_WITH_REVENUE},
ranked AS (
    SELECT year(release_date)::INT AS year, revenue, revenue::DOUBLE AS x,
        row_number() OVER (PARTITION BY year(release_date) ORDER BY revenue) AS i,
        count(*) OVER (PARTITION BY year(release_date)) AS n
    FROM earning WHERE reviews.total_reviews >= 0 AND {IS_RELEASED}
)
SELECT year, n AS n_apps, sum(revenue)::DECIMAL(37, 3) AS total_revenue,
    sum(x) FILTER (i > n - ceil(n / 100)) / nullif(sum(x), 0) AS top1_share,
    sum(x) FILTER (i > n - ceil(n / 10)) / nullif(sum(x), 0) AS top10_share,
    sum((2 * i - n - 1) * x) / nullif(n * sum(x), 0) AS gini
FROM ranked GROUP BY year, n
"""

PRICE_BAND_OUTCOMES = f"""
SELECT year(release_date)::INT AS year,
    CASE WHEN price = 0 THEN 'free' WHEN price <= 5 THEN 'to_5' WHEN price <= 10 THEN 'to_10'
        WHEN price <= 20 THEN 'to_20' WHEN price <= 40 THEN 'to_40' ELSE 'over_40' END AS band,
    count(*) AS n_apps, median(reviews.total_reviews::DOUBLE) AS median_reviews,
    median({REVENUE}::DOUBLE) AS median_revenue
FROM apps
WHERE price >= 0 AND reviews.total_reviews IS NOT NULL AND {IS_RELEASED}
GROUP BY ALL
"""

RELEASE_COMPETITION = f"""
WITH {APP_TAGS},
entrants AS (
    SELECT appid, tagid AS main_tagid, release_date::DATE AS day, reviews.total_reviews AS n
    FROM apps JOIN app_tags USING (appid) WHERE release_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY appid ORDER BY weight DESC NULLS LAST, tagid) = 1
)
SELECT a.appid, a.main_tagid, a.day, count(r.appid) AS n_rivals, count(*) FILTER (r.n > a.n) AS n_bigger_rivals
FROM entrants a
LEFT JOIN entrants r ON r.main_tagid = a.main_tagid AND r.appid <> a.appid AND r.day BETWEEN a.day - 7 AND a.day + 7
GROUP BY ALL
"""
