"""DuckDB SQL reference queries for `graphs`, using exhaustive self-joins on visits."""

from tastegrid.queries.places_sql import RESTAURANTS
from tastegrid.queries.scoring_sql import RATED_SENTENCES

_VISITS = """
SELECT DISTINCT user_id, business_id FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL"""

SIMILAR_RESTAURANTS = f"""
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS audience
    FROM ({_VISITS}) SEMI JOIN ({RESTAURANTS}) USING (business_id)),
matches AS (
    SELECT a.business_id, b.business_id AS similar_id, count(*) AS shared_users,
           count(*) / sqrt(a.audience * b.audience) AS similarity
    FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.business_id != b.business_id
    GROUP BY a.business_id, b.business_id, a.audience, b.audience HAVING count(*) >= 2)
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY round(similarity, 9) DESC, similar_id)::INT
           AS rank,
       similar_id, shared_users, similarity
FROM matches QUALIFY rank <= 5"""

ALL_SIMILAR_USERS = f"""
WITH visits AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM ({_VISITS}) QUALIFY size >= 2)
SELECT a.user_id, b.user_id AS similar_user_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM visits a JOIN visits b ON a.business_id = b.business_id AND a.user_id != b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size HAVING similarity >= 0.3"""

REVIEW_GRAPH_COMPONENTS = f"""
WITH RECURSIVE
edges AS (
    SELECT 'business' AS kind, business_id AS node_id, 'user' AS next_kind, user_id AS next_id FROM ({_VISITS})
    UNION ALL SELECT 'user', user_id, 'business', business_id FROM ({_VISITS})),
labels(kind, node_id, component) USING KEY (kind, node_id) AS (
    SELECT DISTINCT kind, node_id, node_id FROM edges WHERE kind = 'business'
    UNION ALL
    SELECT next_kind, next_id, min(labels.component)
    FROM labels JOIN edges USING (kind, node_id)
    LEFT JOIN recurring.labels known ON known.kind = next_kind AND known.node_id = next_id
    WHERE known.component IS NULL OR labels.component < known.component GROUP BY next_kind, next_id)
SELECT *, count(*) FILTER (kind = 'user') OVER w AS user_count,
       count(*) FILTER (kind = 'business') OVER w AS business_count
FROM labels WINDOW w AS (PARTITION BY component)"""

WELL_RATED_CORE = f"""
WITH RECURSIVE peeled AS (
    SELECT DISTINCT user_id, business_id, 0::BIGINT AS user_degree, 0::BIGINT AS business_degree,
           false AS settled
    FROM ({RATED_SENTENCES})
    UNION ALL
    SELECT *, min(least(users, businesses)) OVER () >= 3
    FROM (SELECT user_id, business_id, count(*) OVER (PARTITION BY user_id) AS businesses,
                 count(*) OVER (PARTITION BY business_id) AS users
          FROM peeled WHERE NOT settled)
    QUALIFY least(users, businesses) >= 3)
SELECT * EXCLUDE (settled) FROM peeled WHERE settled"""
