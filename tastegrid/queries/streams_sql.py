"""DuckDB SQL batch queries that reproduce the final results of the `streams` queries."""

from tastegrid.queries.places_sql import RESTAURANT_CUISINES
from tastegrid.queries.scoring_sql import RATED_SENTENCES
from tastegrid.queries.text_sql import build_mining_ctes, star_score_sql
from tastegrid.queries.upkeep_sql import MERGE_REVIEW_CHANGES

STREAM_CUISINE_REVIEWS = f"""
SELECT DISTINCT cuisine, review_id, user_id, business_id, posted_at
FROM reviews JOIN ({RESTAURANT_CUISINES}) USING (business_id)"""

STREAM_SENTENCE_OPINIONS = f"""
WITH {build_mining_ctes()}
SELECT review_id, sentence_idx, business_id, aspect, polarity, {star_score_sql("polarity", "(-1)", "1")} AS score
FROM keyworded"""

STREAM_REQUEST_FOLLOWUPS = """
SELECT DISTINCT request_id, review_id, business_id, stars,
       (epoch_us(posted_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM recommendation_requests JOIN reviews USING (user_id)
WHERE epoch_us(posted_at) - epoch_us(requested_at) BETWEEN 0 AND 168 * 3600000000"""

STREAM_REVIEW_CHANGES = f"""
SELECT business_id, count(*) AS review_count, count(change_id) AS changed_count,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
FROM ({MERGE_REVIEW_CHANGES}) WHERE business_id IS NOT NULL GROUP BY business_id"""

STREAM_RESTAURANT_SCORES = f"""
SELECT business_id, aspect, count(*) AS rater_count, sum(sentences)::BIGINT AS sentence_count,
       avg(rating) AS score, max(latest) AS last_posted_at
FROM (SELECT user_id, business_id, aspect, count(*) AS sentences, avg(score) AS rating,
             max(posted_at) AS latest
      FROM ({RATED_SENTENCES}) GROUP BY ALL)
GROUP BY business_id, aspect"""

STREAM_ROLLING_SCORES = f"""
SELECT cuisine, aspect, period_start, count(*) AS sentence_count, count(*) FILTER (score <= 2) AS low_count,
       avg(score) AS mean_score
FROM (SELECT *, date_trunc('week', posted_utc)::DATE - unnest([0, 7, 14, 21]) AS period_start
      FROM ({RATED_SENTENCES}))
JOIN ({RESTAURANT_CUISINES}) USING (business_id) GROUP BY ALL"""

STREAM_COMPLAINT_ALERTS = f"""
WITH gaps AS (
    SELECT *, epoch_us(posted_at)
              - lag(epoch_us(posted_at)) OVER (PARTITION BY business_id, aspect ORDER BY posted_at) AS gap
    FROM ({RATED_SENTENCES}) WHERE score <= 2),
runs AS (
    SELECT *, count(*) FILTER (gap > 720 * 3600000000)
              OVER (PARTITION BY business_id, aspect ORDER BY posted_at) AS run
    FROM gaps)
SELECT business_id, aspect, min(posted_at) AS first_at, max(posted_at) AS last_at,
       count(*) AS complaint_count, count(DISTINCT user_id) AS user_count
FROM runs GROUP BY business_id, aspect, run HAVING count(*) >= 3"""
