"""DuckDB SQL equivalents of the `text` queries."""

from tastegrid.queries.places_sql import DISTINCT_REVIEWS, RESTAURANT_CUISINES
from tastegrid.queries.upkeep_sql import MERGE_REVIEW_CHANGES


def star_score_sql(value: str, low: str, high: str) -> str:
    """Build SQL that bins `value` into a 1-5 score: 1 plus 0.5 for each of the eight inner bin edges it exceeds."""
    edges_exceeded = " + ".join(
        f"({value} > {low} + {i} * (({high} - {low}) / 9))::INT" for i in range(1, 9)
    )
    return f"if({low} = {high}, 3, 1 + ({edges_exceeded}) / 2)"


def build_mining_ctes(reviews_sql: str = DISTINCT_REVIEWS) -> str:
    """Build the opinion mining CTEs, from `sentences` and `tokens` through `scored` and `keyworded`."""
    return rf"""
sentences AS MATERIALIZED (
    SELECT * FROM (
        SELECT * EXCLUDE (text, pieces), unnest(pieces) AS sentence,
               (generate_subscripts(pieces, 1) - 1)::INT AS sentence_idx
        FROM (SELECT *, string_split(regexp_replace(text, '[^\x00-\x7F]', '', 'g'), '.') AS pieces
              FROM ({reviews_sql})))
    WHERE regexp_matches(sentence, '[^ \t\n\x0B\f\r]')),
words AS (
    SELECT *, lower(token) AS word FROM (
        SELECT review_id, sentence_idx, (generate_subscripts(found, 1) - 1)::INT AS token_idx,
               unnest(found) AS token
        FROM (SELECT *, regexp_extract_all(sentence, '[A-Za-z]+(?:''[A-Za-z]+)?|[0-9]+') AS found
              FROM sentences))),
classed AS (
    SELECT * REPLACE (coalesce(pos, CASE WHEN regexp_matches(word, '^[0-9]') THEN 'NUM'
                                         WHEN regexp_matches(word, 'ly$') THEN 'ADV'
                                         WHEN regexp_matches(word, '(ing|ed)$') THEN 'VERB'
                                         WHEN regexp_matches(word, '(ble|ful|ous|ive|less)$') THEN 'ADJ'
                                         ELSE 'NOUN' END) AS pos),
           lexicon.pos IS NOT NULL AS listed,
           word IN ('no', 'not', 'never') OR ends_with(word, 'n''t') AS negator
    FROM words LEFT JOIN lexicon USING (word)),
tokens AS MATERIALIZED (
    SELECT * REPLACE (coalesce(lemma, CASE WHEN pos != 'NOUN' OR length(word) <= 3 THEN word
                                           WHEN ends_with(word, 'ies') THEN word[:-4] || 'y'
                                           ELSE regexp_replace(word, '([^s])s$', '\1') END) AS lemma)
    FROM classed),
stops AS (SELECT word FROM stop_words WHERE list_name = 'opinion'),
flagged AS (
    SELECT *, word NOT IN (FROM stops) AS word_kept, lemma NOT IN (FROM stops) AS lemma_kept FROM tokens),
word_lists AS (
    SELECT review_id, sentence_idx,
           coalesce(string_agg(lemma, ' ' ORDER BY token_idx) FILTER (pos = 'NOUN'), '') AS nouns,
           coalesce(string_agg(lemma, ' ' ORDER BY token_idx) FILTER (pos = 'NOUN' AND lemma_kept), '')
               AS features,
           coalesce(string_agg(token, ' ' ORDER BY token_idx) FILTER (pos = 'ADJ' AND word_kept), '')
               AS adjectives,
           coalesce(string_agg(token, ' ' ORDER BY token_idx) FILTER (pos = 'ADV' AND word_kept), '')
               AS adverbs,
           coalesce(string_agg(token, ' ' ORDER BY token_idx) FILTER (pos = 'VERB' AND word_kept), '')
               AS verbs
    FROM sentences LEFT JOIN flagged USING (review_id, sentence_idx) GROUP BY ALL),
opinions AS (
    SELECT review_id, sentence_idx, subjectivity,
           greatest(-1, least(1, polarity * coalesce(lag(intensity) OVER w, 1)))
           * if(lag(negator) OVER w OR (lag(intensity) OVER w IS NOT NULL AND lag(negator, 2) OVER w),
                -0.5, 1) AS opinion
    FROM tokens WINDOW w AS (PARTITION BY review_id, sentence_idx ORDER BY token_idx)
    QUALIFY polarity IS NOT NULL),
sentiment AS MATERIALIZED (
    SELECT sentences.*, count(opinion) AS opinion_count, coalesce(avg(opinion), 0) AS polarity,
           coalesce(avg(subjectivity), 0) AS subjectivity
    FROM sentences LEFT JOIN opinions USING (review_id, sentence_idx) GROUP BY ALL),
scored AS (
    SELECT *, {star_score_sql("polarity", "lo", "hi")} AS score
    FROM sentiment, (SELECT min(polarity) AS lo, max(polarity) AS hi FROM sentiment)),
strongest AS (
    SELECT review_id, sentence_idx, topic, sum(weight) AS strength
    FROM tokens JOIN topic_terms ON pos = 'NOUN' AND lemma = term
    GROUP BY review_id, sentence_idx, topic HAVING strength > 0
    QUALIFY row_number() OVER (
        PARTITION BY review_id, sentence_idx ORDER BY round(strength, 9) DESC, topic DESC) = 1),
keyworded AS (
    SELECT *, {TOPIC_TO_ASPECT_SQL} AS aspect FROM sentiment LEFT JOIN strongest USING (review_id, sentence_idx))"""


TOPIC_TO_ASPECT_SQL = """
CASE WHEN topic IN (2, 6, 7) THEN 'food' WHEN topic IN (3, 4) THEN 'service'
     WHEN topic IN (8, 9) THEN 'price' WHEN topic IS NOT NULL THEN 'ambiance' END"""

_WITH_MINING_CTES = f"WITH {build_mining_ctes()}"

SPLIT_SENTENCES = f"{_WITH_MINING_CTES} SELECT review_id, sentence_idx, user_id, business_id, sentence FROM sentences"

TAG_TOKENS = f"{_WITH_MINING_CTES} SELECT review_id, sentence_idx, token_idx, token, pos, lemma FROM tokens"

EXTRACT_NOUNS = f"{_WITH_MINING_CTES} SELECT review_id, sentence_idx, nouns, features FROM word_lists"

OPINION_WORDS = f"{_WITH_MINING_CTES} SELECT review_id, sentence_idx, adjectives, adverbs, verbs FROM word_lists"

SENTENCE_POLARITY = f"""{_WITH_MINING_CTES}
SELECT review_id, sentence_idx, opinion_count, polarity, subjectivity FROM sentiment"""

MINE_OPINIONS = f"""{_WITH_MINING_CTES}
SELECT review_id, sentence_idx, user_id, business_id, sentence, nouns, adjectives, adverbs, verbs,
       polarity, subjectivity, score
FROM scored JOIN word_lists USING (review_id, sentence_idx)"""

REFRESH_SENTENCE_SCORES = f"""
WITH {build_mining_ctes(MERGE_REVIEW_CHANGES)}
SELECT review_id, sentence_idx, polarity, score, change_id IS NOT NULL AS changed FROM scored"""

KEYWORD_ASPECTS = f"""{_WITH_MINING_CTES}
SELECT review_id, sentence_idx, topic, aspect, coalesce(strength, 0) AS strength FROM keyworded"""

STAR_BINS = f"""{_WITH_MINING_CTES},
ranged AS (
    SELECT cuisine, polarity, min(polarity) OVER w AS lo, max(polarity) OVER w AS hi
    FROM sentiment JOIN ({RESTAURANT_CUISINES}) USING (business_id) WINDOW w AS (PARTITION BY cuisine))
SELECT cuisine, score, count(polarity) AS sentence_count,
       min(polarity) AS min_polarity, max(polarity) AS max_polarity
FROM (SELECT cuisine, unnest(range(2, 11)) / 2 AS score FROM (SELECT DISTINCT cuisine FROM ranged))
LEFT JOIN (SELECT *, {star_score_sql("polarity", "lo", "hi")} AS score FROM ranged) USING (cuisine, score)
GROUP BY ALL"""

SENTIMENT_VS_STARS = f"""{_WITH_MINING_CTES}
SELECT stars, count(*) AS review_count, avg(score) AS mean_score, median(score) AS median_score,
       count(*) FILTER (abs(score - stars) <= 1) AS within_one
FROM (SELECT review_id, stars, avg(score) AS score FROM scored GROUP BY ALL)
WHERE stars BETWEEN 1 AND 5 GROUP BY stars"""

NOUN_OPINION_PAIRS = f"""{_WITH_MINING_CTES},
mentions AS (
    SELECT DISTINCT review_id, sentence_idx, n.lemma AS noun, a.word AS adjective
    FROM flagged n JOIN flagged a USING (review_id, sentence_idx)
    WHERE n.pos = 'NOUN' AND n.lemma_kept AND a.pos = 'ADJ' AND a.word_kept)
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY count(*) DESC, noun, adjective)::INT AS rank,
       noun, adjective, count(*) AS sentence_count, round(avg(polarity), 12) AS mean_polarity
FROM mentions JOIN sentiment USING (review_id, sentence_idx)
WHERE business_id IS NOT NULL GROUP BY business_id, noun, adjective QUALIFY rank <= 10"""

ASPECT_EVIDENCE = f"""{_WITH_MINING_CTES}
SELECT business_id, aspect, count(*) AS sentence_count,
       count(*) FILTER (polarity > 0) AS positive_count, count(*) FILTER (polarity < 0) AS negative_count,
       first(sentence ORDER BY polarity DESC, review_id, sentence_idx) FILTER (polarity > 0) AS best_sentence,
       first(sentence ORDER BY polarity, review_id, sentence_idx) FILTER (polarity < 0) AS worst_sentence
FROM keyworded WHERE business_id IS NOT NULL AND aspect IS NOT NULL GROUP BY ALL"""

LEXICON_GAPS = f"""{_WITH_MINING_CTES}
SELECT word, pos, sum(uses)::BIGINT AS token_count, count(*) AS review_count,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean_stars
FROM (SELECT review_id, word, pos, count(*) AS uses FROM tokens WHERE NOT listed AND pos != 'NUM' GROUP BY ALL)
JOIN ({DISTINCT_REVIEWS}) USING (review_id) GROUP BY word, pos"""

EXACT_NOUN_COUNTS = f"{_WITH_MINING_CTES} SELECT lemma AS noun, count(*) AS uses FROM tokens WHERE pos = 'NOUN' GROUP BY ALL"

ADJECTIVE_LINKS = f"""{_WITH_MINING_CTES}
SELECT word, lead(word, 2) OVER w AS other
FROM tokens WINDOW w AS (PARTITION BY review_id, sentence_idx ORDER BY token_idx)
QUALIFY pos = 'ADJ' AND lead(word) OVER w = 'and' AND lead(pos, 2) OVER w = 'ADJ' AND word != other"""
