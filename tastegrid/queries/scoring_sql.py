"""DuckDB SQL equivalents of the `scoring` queries, with one row per rating and a separate CTE per count."""

from tastegrid.queries.places_sql import (
    DISTINCT_REVIEWS,
    RESTAURANT_LOCATIONS,
    RESTAURANTS,
)
from tastegrid.queries.text_sql import TOPIC_TO_ASPECT_SQL

RATED_SENTENCES = f"""
SELECT DISTINCT *, {TOPIC_TO_ASPECT_SQL} AS aspect, make_timestamp(epoch_us(posted_at)) AS posted_utc
FROM scored_sentences
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND topic IS NOT NULL AND score BETWEEN 1 AND 5"""

SINGLE_MARKET_SENTENCES = f"SELECT *, 0 AS market FROM ({RATED_SENTENCES})"

TRAINING_MARKET_SENTENCES = (
    f"{SINGLE_MARKET_SENTENCES} WHERE posted_utc < TIMESTAMP '2024-01-01'"
)


def build_scoring_ctes(sentences_sql: str = SINGLE_MARKET_SENTENCES) -> str:
    """Build the per-`market` scoring CTEs, from `ratings` through `weights` and `preferences`."""
    return f"""
rated AS MATERIALIZED ({sentences_sql}),
ratings AS MATERIALIZED (
    SELECT market, user_id, business_id, aspect, count(*) AS sentence_count, avg(score) AS s
    FROM rated GROUP BY ALL),
totals AS (
    SELECT market, count(DISTINCT user_id) AS u, count(DISTINCT business_id) AS n FROM ratings GROUP BY ALL),
pairs AS (SELECT market, user_id, business_id, count(*) AS a FROM ratings GROUP BY ALL),
habits AS (SELECT market, user_id, aspect, count(*) AS k FROM ratings GROUP BY ALL),
means AS MATERIALIZED (
    SELECT market, business_id, aspect, count(*) AS m, avg(s) AS r FROM ratings GROUP BY ALL),
deltas AS (
    SELECT *, if(r > s, (r - s + 1) / r, 1 / r) AS delta
    FROM ratings JOIN means USING (market, business_id, aspect)),
sums AS (
    SELECT market, business_id, aspect, r, m, n,
           sum(delta) + (u - m) / r AS delta_sum, u * (0.1 / r) AS fallback_sum
    FROM deltas JOIN totals USING (market) GROUP BY market, business_id, aspect, r, m, n, u),
cells AS (
    SELECT *, ((k + 1) / a) * (n / (m + 1)) AS concern, coalesce(delta_sum / k, fallback_sum / m) AS requirement
    FROM pairs JOIN sums USING (market, business_id) LEFT JOIN habits USING (market, user_id, aspect)),
weights AS MATERIALIZED (
    SELECT *, concern * requirement AS weight,
           sum(concern * requirement) OVER (PARTITION BY market, user_id) AS weight_sum
    FROM cells WHERE k IS NOT NULL),
preferences AS (
    SELECT market, user_id, aspect, ((coalesce(k, 0) + 1) / v) * (n / (f + 1)) AS concern,
           coalesce(mean_delta, stand_in) AS requirement, concern * requirement AS weight
    FROM (SELECT market, user_id, count(*) AS v FROM pairs GROUP BY ALL)
    JOIN totals USING (market)
    JOIN (SELECT market, aspect, count(*) AS f, avg(0.1 / r) AS stand_in FROM means GROUP BY ALL) USING (market)
    LEFT JOIN (SELECT market, user_id, aspect, count(*) AS k, avg(delta) AS mean_delta FROM deltas GROUP BY ALL)
        USING (market, user_id, aspect))"""


_WITH_SCORING_CTES = f"WITH {build_scoring_ctes()}"

USER_ASPECT_SCORES = f"{_WITH_SCORING_CTES} SELECT user_id, business_id, aspect, sentence_count, s AS score FROM ratings"

RESTAURANT_ASPECT_SCORES = f"{_WITH_SCORING_CTES} SELECT business_id, aspect, m AS rater_count, r AS score FROM means"

RATING_GRID = f"""{_WITH_SCORING_CTES}
SELECT user_id, business_id, aspect, s IS NOT NULL AS rated, coalesce(s, 0) AS score, r AS business_score,
       m AS rater_count, a AS pair_aspect_count, coalesce(k, 0) AS user_aspect_count
FROM pairs JOIN (SELECT DISTINCT market, aspect FROM ratings) USING (market)
LEFT JOIN ratings USING (market, user_id, business_id, aspect)
LEFT JOIN means USING (market, business_id, aspect)
LEFT JOIN habits USING (market, user_id, aspect)"""

RATING_GRID_COVERAGE = f"""{_WITH_SCORING_CTES}
SELECT label AS aspect, count(DISTINCT user_id) AS user_count, count(DISTINCT business_id) AS business_count,
       count(*) AS rating_count, u * n * count(DISTINCT rated_aspect) AS grid_cells,
       rating_count / grid_cells AS density
FROM (SELECT user_id, business_id, aspect AS rated_aspect, unnest([aspect, 'all']) AS label FROM ratings), totals
GROUP BY label, u, n"""

USER_CONCERN = (
    f"{_WITH_SCORING_CTES} SELECT user_id, business_id, aspect, concern FROM weights"
)

RATING_DELTA = f"""{_WITH_SCORING_CTES}
SELECT user_id, business_id, aspect, s AS score, r AS business_score, delta FROM deltas"""

DELTA_SUMS = f"{_WITH_SCORING_CTES} SELECT business_id, aspect, delta_sum, fallback_sum FROM sums"

USER_REQUIREMENT = f"""{_WITH_SCORING_CTES}
SELECT user_id, business_id, aspect, requirement, k IS NULL AS fallback FROM cells"""

ASPECT_WEIGHTS = f"{_WITH_SCORING_CTES} SELECT user_id, business_id, aspect, weight, weight_sum FROM weights"

PREFERENCE_WEIGHTS = f"{_WITH_SCORING_CTES} SELECT user_id, aspect, concern, requirement, weight FROM preferences"

EVALUATE_PREDICTIONS = f"""
WITH {build_scoring_ctes(TRAINING_MARKET_SENTENCES)},
tested AS (
    SELECT user_id, business_id, actual, (SELECT avg(score) FROM rated) AS global_mean,
           avg(r) AS business_mean, sum(weight * r) / sum(weight) AS preference
    FROM (SELECT user_id, business_id, avg(score) AS actual
          FROM ({RATED_SENTENCES}) ANTI JOIN pairs USING (user_id, business_id) GROUP BY ALL)
    JOIN means USING (business_id) JOIN preferences USING (user_id, aspect)
    GROUP BY user_id, business_id, actual),
errors AS (UNPIVOT tested ON global_mean, business_mean, preference INTO NAME method VALUE predicted)
SELECT method, count(predicted) AS pair_count, avg(abs(predicted - actual)) AS mae,
       sqrt(avg(pow(predicted - actual, 2))) AS rmse
FROM (SELECT unnest(['global_mean', 'business_mean', 'preference']) AS method) LEFT JOIN errors USING (method)
GROUP BY method"""

RESTAURANT_ASPECT_PROFILE = f"""{_WITH_SCORING_CTES}
SELECT business_id, coalesce(raters, 0) AS rater_count,
       max(r) FILTER (aspect = 'food') AS food, max(r) FILTER (aspect = 'service') AS service,
       max(r) FILTER (aspect = 'price') AS price, max(r) FILTER (aspect = 'ambiance') AS ambiance,
       first(aspect ORDER BY round(r, 9) DESC, aspect) AS best_aspect,
       first(aspect ORDER BY round(r, 9), aspect) AS worst_aspect
FROM ({RESTAURANTS}) LEFT JOIN means USING (business_id)
LEFT JOIN (SELECT business_id, count(*) AS raters FROM pairs GROUP BY ALL) USING (business_id)
GROUP BY business_id, raters"""

ASPECT_LEADERS = f"""{_WITH_SCORING_CTES}
SELECT location, aspect,
       row_number() OVER (PARTITION BY location, aspect ORDER BY round(r, 9) DESC, m DESC, business_id)::INT
           AS rank,
       business_id, round(r, 9) AS score, m AS rater_count,
       avg(round(r, 9)) OVER (PARTITION BY location, aspect) AS location_score
FROM means JOIN ({RESTAURANT_LOCATIONS}) USING (business_id) WHERE location IS NOT NULL QUALIFY rank <= 5"""

MONTHLY_ASPECT_TREND = f"""
WITH dated AS (SELECT *, date_trunc('month', posted_utc)::DATE AS month FROM ({RATED_SENTENCES})),
months AS (SELECT DISTINCT business_id, aspect, month AS month_start FROM dated)
SELECT business_id, aspect, month_start, count(*) FILTER (month = month_start) AS sentence_count,
       avg(score) FILTER (month = month_start) AS mean_score, avg(score) AS trailing_score,
       avg(score) FILTER (date_diff('month', month, month_start) = 1) AS previous_score
FROM months JOIN dated USING (business_id, aspect)
WHERE date_diff('month', month, month_start) BETWEEN 0 AND 2 GROUP BY business_id, aspect, month_start"""

ASPECT_SCORES_AT_REVIEW_TIME = f"""
WITH history AS (
    SELECT r.review_id, s.user_id AS rater, aspect, avg(score) AS rating
    FROM ({DISTINCT_REVIEWS}) r JOIN ({RATED_SENTENCES}) s
        ON s.business_id = r.business_id AND s.posted_at < r.posted_at
    GROUP BY ALL)
SELECT review_id, user_id, business_id, stars, count(DISTINCT rater) AS rater_count,
       avg(rating) FILTER (aspect = 'food') AS food, avg(rating) FILTER (aspect = 'service') AS service,
       avg(rating) FILTER (aspect = 'price') AS price, avg(rating) FILTER (aspect = 'ambiance') AS ambiance
FROM ({DISTINCT_REVIEWS}) LEFT JOIN history USING (review_id) GROUP BY ALL"""
