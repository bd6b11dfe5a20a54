"""DuckDB reference queries for the audience jobs."""

from playatlas.plans.shared_sql import (
    APP_TAGS,
    IDENTIFIED_REVIEWS,
    LINKS,
    LOADED_REVIEWS,
    PAIRS,
    similarity_metrics_sql,
    pair_table_sql,
)

BUILD_SHARED_REVIEWERS = f"WITH {PAIRS} FROM pairs"

PAIR_SIMILARITY = f"WITH {PAIRS} SELECT *, {similarity_metrics_sql('shared_reviewers', 'reviews1', 'reviews2')} FROM pairs"

UPDATE_SHARED_REVIEWERS = f"""
WITH {PAIRS}, {LOADED_REVIEWS},
rebuilt AS {pair_table_sql("(SELECT appid, author.steamid FROM loaded_reviews)")}
SELECT appid1, appid2, coalesce(pairs.shared_reviewers, 0) AS shared_before, rebuilt.shared_reviewers AS shared_after,
    rebuilt.reviews1, rebuilt.reviews2
FROM rebuilt LEFT JOIN pairs USING (appid1, appid2)
WHERE shared_after > shared_before
"""

AUDIENCE_MEMBERSHIPS = """
SELECT DISTINCT author.steamid, appid, count(*) OVER (PARTITION BY appid) AS review_count
FROM reviews QUALIFY author.steamid IS NOT NULL
"""

REVIEWER_PAIR_LOAD = """
WITH loads AS (
    SELECT n_apps, count(*) AS n_reviewers, n_reviewers * n_apps * (n_apps - 1) // 2 AS n_pairs
    FROM (SELECT count(DISTINCT appid) AS n_apps FROM reviews WHERE author.steamid IS NOT NULL GROUP BY author.steamid)
    GROUP BY n_apps
)
SELECT *, sum(n_pairs) OVER (ORDER BY n_apps DESC) / nullif(sum(n_pairs) OVER (), 0) AS share_from_here FROM loads
"""

ANONYMOUS_REVIEWER_EFFECT = f"""
WITH affected AS (SELECT appid, count(*) AS n FROM reviews GROUP BY appid HAVING bool_or(author.steamid = 0)),
known AS {pair_table_sql("(SELECT appid, nullif(author.steamid, 0) AS steamid FROM reviews)")}
SELECT x.appid AS appid1, y.appid AS appid2, coalesce(shared_reviewers, 0) AS shared_known,
    (shared_known + 1) / (x.n + y.n - shared_known - 1) AS jaccard_with,
    shared_known / (x.n + y.n - shared_known) AS jaccard_without,
    jaccard_with > 0.1 AND jaccard_without <= 0.1 AS loses_link
FROM affected x JOIN affected y ON x.appid < y.appid
LEFT JOIN known ON known.appid1 = x.appid AND known.appid2 = y.appid
"""

SIMILAR_APPS_TOP_K = f"""
WITH {PAIRS},
both_ways AS (SELECT appid1 AS own, appid2 AS other, * FROM scored UNION ALL SELECT appid2, appid1, * FROM scored)
SELECT own AS appid, (row_number() OVER (PARTITION BY own ORDER BY jaccard DESC, other))::INT AS rank,
    other AS similar_appid, name AS similar_name, shared_reviewers, jaccard
FROM both_ways LEFT JOIN apps ON apps.appid = other
QUALIFY rank <= 10
"""

RECOMMEND_FROM_NEIGHBORS = f"""
WITH {LINKS}, {IDENTIFIED_REVIEWS},
candidates AS (
    SELECT steamid, other AS appid,
        sum(1000000 * shared_reviewers // (reviews1 + reviews2 - shared_reviewers))::BIGINT AS score
    FROM (SELECT DISTINCT steamid, appid FROM identified WHERE voted_up) JOIN arcs USING (appid)
    GROUP BY steamid, other
)
SELECT steamid, (row_number() OVER (PARTITION BY steamid ORDER BY score DESC, appid))::INT AS rank, appid, score
FROM candidates ANTI JOIN identified USING (steamid, appid)
QUALIFY rank <= 10
"""

FREQUENT_APP_TRIPLES = f"""
WITH {IDENTIFIED_REVIEWS},
members AS (SELECT *, count(*) OVER (PARTITION BY appid) AS r FROM (SELECT DISTINCT steamid, appid FROM identified))
SELECT x.appid AS appid1, y.appid AS appid2, z.appid AS appid3, count(*) AS support,
    support * (SELECT count(DISTINCT steamid) FROM members) ** 2 / (x.r * y.r * z.r) AS lift
FROM members x
JOIN members y ON x.steamid = y.steamid AND x.appid < y.appid
JOIN members z ON y.steamid = z.steamid AND y.appid < z.appid
GROUP BY x.appid, y.appid, z.appid, x.r, y.r, z.r
HAVING count(*) >= 5
"""

PUBLISHER_AUDIENCE_OVERLAP = f"""
WITH {IDENTIFIED_REVIEWS},
members AS (
    SELECT DISTINCT publisher, steamid
    FROM identified JOIN (SELECT appid, unnest(publishers) AS publisher FROM apps) USING (appid)
    WHERE publisher <> ''
)
SELECT appid1 AS publisher1, appid2 AS publisher2, reviews1 AS audience1, reviews2 AS audience2, shared_reviewers,
    shared_reviewers / (reviews1 + reviews2 - shared_reviewers) AS jaccard
FROM {pair_table_sql("(SELECT publisher AS appid, steamid FROM members)")}
"""

LINK_TAG_AGREEMENT = f"""
WITH {LINKS}, {APP_TAGS},
vectors AS (
    SELECT appid, tagid, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY appid)) AS weight
    FROM app_tags WHERE app_tags.weight > 0
),
products AS (
    SELECT appid1, appid2, count(*) AS n, sum(x.weight * y.weight) AS product
    FROM links JOIN vectors x ON x.appid = appid1 JOIN vectors y ON y.appid = appid2 AND y.tagid = x.tagid
    GROUP BY ALL
)
SELECT appid1, appid2, jaccard, coalesce(n, 0)::INT AS shared_tags,
    CASE WHEN appid1 IN (SELECT appid FROM vectors) AND appid2 IN (SELECT appid FROM vectors)
        THEN coalesce(product, 0) END AS tag_cosine
FROM links LEFT JOIN products USING (appid1, appid2)
"""

SUGGEST_MISSING_TAGS = f"""
WITH {LINKS}, {APP_TAGS},
carried AS (SELECT arcs.appid, other, tagid FROM arcs JOIN app_tags ON app_tags.appid = other)
FROM (SELECT appid, tagid, count(*) AS n_with_tag FROM carried GROUP BY ALL)
JOIN (SELECT appid, count(DISTINCT other) AS n_neighbors FROM carried GROUP BY ALL) USING (appid)
SEMI JOIN apps USING (appid)
ANTI JOIN app_tags USING (appid, tagid)
WHERE n_with_tag >= 2 AND 2 * n_with_tag >= n_neighbors
"""

DEVELOPER_RETURNING_AUDIENCE = f"""
WITH {IDENTIFIED_REVIEWS},
credits AS (SELECT appid, release_date, unnest(developers) AS developer FROM apps),
predecessors AS (
    SELECT DISTINCT later.appid, earlier.appid AS predecessor
    FROM credits later JOIN credits earlier USING (developer)
    WHERE developer <> '' AND earlier.release_date < later.release_date
),
times AS (
    SELECT steamid, appid, min(timestamp_created) AS written FROM identified
    WHERE timestamp_created IS NOT NULL GROUP BY ALL
),
followers AS (
    SELECT p.appid, count(DISTINCT own.steamid) AS n_followers
    FROM predecessors p JOIN times own ON own.appid = p.appid
    JOIN times earlier ON earlier.appid = predecessor AND earlier.steamid = own.steamid
    WHERE earlier.written < own.written
    GROUP BY p.appid
)
SELECT appid, n_predecessors, coalesce(n, 0) AS n_reviewers, coalesce(n_followers, 0) AS n_returning,
    n_returning / n AS returning_share
FROM (SELECT appid, count(*) AS n_predecessors FROM predecessors GROUP BY appid)
LEFT JOIN (SELECT appid, count(*) AS n FROM times GROUP BY appid) USING (appid)
LEFT JOIN followers USING (appid)
"""
