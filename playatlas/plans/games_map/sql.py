"""DuckDB reference queries for the games-map jobs that can be expressed in SQL."""

from playatlas.plans.shared_sql import APP_TAGS, LINKS, PAIRS, PASSES_FILTER, REVENUE

_SIZE = "CASE WHEN reviews.total_reviews >= 0 THEN ln(reviews.total_reviews::DOUBLE + 1) / ln(1.1) END"

EXPORT_MAP_NODES = f"SELECT appid AS id, nullif(name, '') AS label, {_SIZE} AS size FROM apps WHERE appid < 500000"

EXPORT_MAP_EDGES = f"""
WITH {LINKS}
SELECT appid1 AS source, appid2 AS target, jaccard AS weight FROM links WHERE appid2 < 500000
"""

OVERLAP_MAP_EDGES = f"""
WITH {PAIRS}
SELECT appid1 AS source, appid2 AS target, shared_reviewers / least(reviews1, reviews2) AS weight
FROM pairs WHERE appid2 < 500000 AND weight > 0.2
"""

RESCALE_NODE_SIZES = f"""
SELECT *, 1 + (size - min(size) OVER ()) * 99 / nullif(max(size) OVER () - min(size) OVER (), 0) AS display_size
FROM (SELECT appid, {_SIZE} AS size FROM apps)
"""

PUBLISH_APPS_VIEW = f"""
WITH uses AS (SELECT appid, unnest(tagids) AS tag, generate_subscripts(tagids, 1) AS place FROM apps),
named AS (
    SELECT appid, list(struct_pack(tagname := tagname, weight := tag.weight) ORDER BY place) AS tagnames
    FROM uses JOIN store_tags ON store_tags.tagid = tag.tagid GROUP BY appid
)
SELECT apps.*, {REVENUE} AS revenue_estimate, tagnames FROM apps LEFT JOIN named USING (appid)
"""

QUERY_MAP_VIEWS = f"""
WITH ends AS (SELECT unnest([source, target]) AS appid, weight FROM ({EXPORT_MAP_EDGES}))
SELECT appid AS id, name AS label, revenue_estimate, tagnames[1].tagname AS first_tag, count(weight) AS n_edges,
    max(weight) AS max_weight
FROM ({PUBLISH_APPS_VIEW}) LEFT JOIN ends USING (appid)
WHERE appid < 500000
GROUP BY ALL
"""

MAP_TRIANGLES = f"""
WITH {LINKS},
closed AS (
    SELECT x.appid, count(*) AS n
    FROM arcs x JOIN arcs y USING (appid) JOIN links l ON l.appid1 = x.other AND l.appid2 = y.other
    GROUP BY x.appid
)
SELECT appid, count(*) AS degree, sum(jaccard) AS strength, coalesce(n, 0) AS triangles,
    CASE WHEN count(*) > 1 THEN 2 * coalesce(n, 0) / (count(*) * (count(*) - 1)) ELSE 0 END AS clustering
FROM arcs LEFT JOIN closed USING (appid)
GROUP BY appid, n
"""

MAP_COMPONENTS = f"""
WITH RECURSIVE {LINKS},
reached AS (
    SELECT DISTINCT appid, appid AS origin FROM reviews
    UNION
    SELECT other, origin FROM reached JOIN arcs USING (appid) WHERE origin < other
)
SELECT appid, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY appid
"""

MAP_HOPS_FROM_HUB = f"""
WITH RECURSIVE {LINKS},
reached (appid, hops, via_appid) USING KEY (appid) AS (
    (SELECT appid, 0, NULL::BIGINT FROM arcs GROUP BY appid ORDER BY count(*) DESC, appid LIMIT 1)
    UNION ALL
    SELECT other, min(hops) + 1, min(appid)
    FROM reached JOIN arcs USING (appid)
    WHERE other NOT IN (SELECT appid FROM recurring.reached)
    GROUP BY other
)
FROM reached
"""

PUBLISH_REVIEW_WAREHOUSE = f"""
WITH {APP_TAGS}, {PAIRS},
passing AS (SELECT filter_id, appid, {REVENUE} AS revenue FROM tag_filters f, apps a WHERE {PASSES_FILTER}),
app_figures AS (
    SELECT filter_id, count(*) AS n_apps, count(*) FILTER (appid < 500000) AS n_nodes, sum(revenue) AS revenue
    FROM passing GROUP BY filter_id
),
pair_figures AS (
    SELECT x.filter_id, count(*) AS n_pairs, count(*) FILTER (appid2 < 500000 AND jaccard > 0.1) AS n_edges
    FROM scored JOIN passing x ON x.appid = appid1 JOIN passing y ON y.appid = appid2 AND y.filter_id = x.filter_id
    GROUP BY x.filter_id
)
SELECT filter_id, coalesce(n_apps, 0) AS n_apps, coalesce(n_nodes, 0) AS n_nodes,
    revenue::DECIMAL(37, 3) AS total_revenue, coalesce(n_pairs, 0) AS n_pairs, coalesce(n_edges, 0) AS n_edges
FROM tag_filters LEFT JOIN app_figures USING (filter_id) LEFT JOIN pair_figures USING (filter_id)
"""

MAP_LINK_HISTORY = """
WITH dated AS (
    SELECT appid, author.steamid, year(timestamp_created) AS written FROM reviews WHERE timestamp_created IS NOT NULL
),
years AS (SELECT unnest(generate_series(min(written), max(written))) AS map_year FROM dated),
audiences AS (
    SELECT DISTINCT map_year, appid, steamid, count(*) OVER (PARTITION BY map_year, appid) AS n
    FROM dated JOIN years ON written <= map_year
),
scored AS (
    SELECT map_year, x.appid AS appid1, y.appid AS appid2, count(*) / (x.n + y.n - count(*)) AS jaccard
    FROM audiences x JOIN audiences y USING (map_year, steamid)
    WHERE x.appid < y.appid
    GROUP BY map_year, x.appid, y.appid, x.n, y.n
),
linked AS (
    SELECT *, map_year - row_number() OVER (PARTITION BY appid1, appid2 ORDER BY map_year) AS spell
    FROM scored WHERE jaccard > 0.1
)
SELECT appid1, appid2, min(map_year)::INT AS first_year, max(map_year)::INT AS last_year, max(jaccard) AS peak_jaccard,
    max(map_year) = (SELECT max(written) FROM dated) AS is_current
FROM linked
GROUP BY appid1, appid2, spell
"""
