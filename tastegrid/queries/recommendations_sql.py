"""DuckDB SQL reference queries for `recommendations`, ranking the full cross join of users and businesses."""

from tastegrid.queries.places_sql import REQUESTED_BUSINESS_IDS, RESTAURANT_CUISINES
from tastegrid.queries.scoring_sql import (
    SINGLE_MARKET_SENTENCES,
    RATED_SENTENCES,
    TRAINING_MARKET_SENTENCES,
    build_scoring_ctes,
)
from tastegrid.queries.text_sql import star_score_sql


def _ranking_ctes(sentences_sql: str = SINGLE_MARKET_SENTENCES) -> str:
    return f"""
WITH {build_scoring_ctes(sentences_sql)},
grid AS (
    SELECT market, user_id, business_id, share IS NOT NULL AS is_rated, coalesce(share, 0) AS satisfaction
    FROM (SELECT DISTINCT market, user_id FROM ratings)
    JOIN (SELECT DISTINCT market, business_id FROM ratings) USING (market)
    LEFT JOIN (SELECT market, user_id, business_id, round(sum(weight * r) / max(weight_sum), 9) AS share
               FROM weights GROUP BY ALL) USING (market, user_id, business_id)),
predicted AS (
    SELECT *, {star_score_sql("satisfaction", "lo", "hi")} AS predicted_score
    FROM grid JOIN (SELECT market, min(satisfaction) AS lo, max(satisfaction) AS hi FROM grid GROUP BY ALL)
        USING (market)),
lists AS (
    SELECT market, user_id,
           row_number() OVER (PARTITION BY market, user_id
                              ORDER BY predicted_score DESC, satisfaction DESC, business_id)::INT AS rank,
           business_id, satisfaction, predicted_score
    FROM predicted QUALIFY rank <= 5)"""


SATISFACTION_SCORES = f"""{_ranking_ctes()}
SELECT user_id, business_id, satisfaction, predicted_score FROM predicted WHERE is_rated"""

SATISFACTION_MATRIX = f"""{_ranking_ctes()}
SELECT user_id,
       coalesce(string_agg(printf('%s:%.1f', business_id, predicted_score), ' ' ORDER BY business_id)
                FILTER (predicted_score > 1), '') AS cells,
       count(*) FILTER (predicted_score = 1) AS floor_count, avg(predicted_score) AS mean_score
FROM predicted GROUP BY user_id"""

RECOMMEND_RESTAURANTS = f"{_ranking_ctes()} SELECT * EXCLUDE (market) FROM lists"

LOOKUP_RECOMMENDATIONS = f"{RECOMMEND_RESTAURANTS} WHERE user_id IN (SELECT user_id FROM recommendation_requests)"

EXPLAIN_RECOMMENDATIONS = f"""{_ranking_ctes()}
SELECT user_id, rank, aspect, business_id, r AS business_score, s AS own_score,
       weight * r / weight_sum AS contribution
FROM lists JOIN weights USING (user_id, business_id) LEFT JOIN ratings USING (user_id, business_id, aspect)"""

REFRESH_RECOMMENDATIONS = f"""
WITH old_lists AS ({_ranking_ctes(TRAINING_MARKET_SENTENCES)} SELECT user_id, business_id, rank AS old_rank FROM lists),
new_lists AS ({_ranking_ctes()} SELECT user_id, business_id, rank AS new_rank FROM lists)
SELECT user_id, business_id, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'moved' END AS change
FROM old_lists FULL JOIN new_lists USING (user_id, business_id) WHERE old_rank IS DISTINCT FROM new_rank"""

_CUISINE_MARKETS = f"""
SELECT *, cuisine AS market FROM ({RATED_SENTENCES}) JOIN ({RESTAURANT_CUISINES}) USING (business_id)"""

RECOMMEND_PER_CUISINE = f"""{_ranking_ctes(_CUISINE_MARKETS)}
SELECT market AS cuisine, * EXCLUDE (market) FROM lists"""

_REQUESTED_MARKETS = f"""
SELECT *, [cuisine, location] AS market
FROM ({RATED_SENTENCES}) JOIN ({REQUESTED_BUSINESS_IDS}) USING (business_id)"""

ANSWER_REQUESTS = f"""{_ranking_ctes(_REQUESTED_MARKETS)}
SELECT request_id, rank, business_id, satisfaction, predicted_score
FROM (SELECT DISTINCT request_id, user_id, [cuisine, location] AS market FROM recommendation_requests)
JOIN lists USING (market, user_id)"""

UNRATED_SATISFACTION = f"""
WITH {build_scoring_ctes()},
candidates AS (SELECT business_id FROM pairs GROUP BY ALL HAVING count(*) >= 5)
SELECT user_id, business_id, round(sum(weight * r) / sum(weight), 9) AS satisfaction
FROM candidates JOIN means USING (business_id) JOIN preferences USING (aspect)
ANTI JOIN pairs USING (user_id, business_id) GROUP BY ALL"""

RECOMMEND_BY_PREFERENCE = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY satisfaction DESC, business_id)::INT AS rank,
       business_id, satisfaction
FROM ({UNRATED_SATISFACTION}) QUALIFY rank <= 5"""

EVALUATE_RECOMMENDATIONS = f"""
WITH {build_scoring_ctes(TRAINING_MARKET_SENTENCES)},
liked AS (
    SELECT user_id, business_id, count(*) OVER (PARTITION BY user_id) AS likes
    FROM ({RATED_SENTENCES}) ANTI JOIN pairs USING (user_id, business_id)
    WHERE user_id IN (SELECT user_id FROM pairs)
    GROUP BY user_id, business_id HAVING round(avg(score), 9) > 3),
merits AS (
    SELECT user_id, business_id, round(sum(weight * r) / sum(weight), 9) AS preference,
           round(avg(r), 9) AS average, max(raters)::DOUBLE AS popular
    FROM (SELECT business_id, count(*) AS raters FROM pairs GROUP BY ALL HAVING raters >= 5)
    JOIN means USING (business_id) JOIN preferences USING (aspect) ANTI JOIN pairs USING (user_id, business_id)
    WHERE user_id IN (SELECT user_id FROM liked) GROUP BY ALL),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY method, user_id ORDER BY merit DESC, business_id) AS rank
    FROM (UNPIVOT merits ON preference, average, popular INTO NAME method VALUE merit) QUALIFY rank <= 5)
SELECT method, user_count, count(likes) AS hit_count, count(DISTINCT business_id) AS business_count,
       coalesce(sum(1 / likes), 0) / nullif(user_count, 0) AS recall,
       coalesce(sum(1 / log2(rank + 1) / list_sum([1 / log2(i + 2) FOR i IN range(5) IF i < likes])), 0)
           / nullif(user_count, 0) AS ndcg
FROM (SELECT unnest(['preference', 'average', 'popular']) AS method, count(DISTINCT user_id) AS user_count FROM liked)
LEFT JOIN lists USING (method) LEFT JOIN liked USING (user_id, business_id)
GROUP BY method, user_count"""
