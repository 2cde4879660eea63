"""DuckDB SQL equivalents of the `topics` queries that do not require a solver."""

from tastegrid.queries.text_sql import TOPIC_TO_ASPECT_SQL

_TERM_CTES = r"""
documents AS MATERIALIZED (
    SELECT *, [word FOR word IN regexp_split_to_array(coalesce(array_to_string(nouns, ' '), ''),
                                                      '[ \t\n\x0B\f\r]')
               IF NOT regexp_full_match(word, '[0-9]*')] AS words
    FROM (SELECT DISTINCT * FROM noun_sentences)),
uses AS MATERIALIZED (
    SELECT review_id, sentence_idx, lower(found) AS term, count(*) AS term_count
    FROM (SELECT *, unnest(regexp_extract_all(array_to_string(words, ' '), '[A-Za-z0-9_]{2,}')) AS found
          FROM documents)
    WHERE lower(found) NOT IN (SELECT word FROM stop_words WHERE list_name = 'vocabulary') GROUP BY ALL),
kept AS MATERIALIZED (
    SELECT term, count(*) AS doc_count, sum(term_count)::BIGINT AS total_count,
           ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*))) + 1 AS idf
    FROM uses GROUP BY term HAVING count(*) BETWEEN 50 AND 0.75 * (SELECT count(*) FROM documents)
    ORDER BY total_count DESC, term LIMIT 20000),
counts AS MATERIALIZED (SELECT * FROM uses SEMI JOIN kept USING (term)),
ranked AS (
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term)::INT AS rank,
           term, weight, doc_count
    FROM topic_terms JOIN kept USING (term) WHERE weight > 0 QUALIFY rank <= 15)"""

NOUN_DOCUMENTS = f"""WITH {_TERM_CTES}
SELECT review_id, sentence_idx, coalesce(array_to_string(words, ' '), '') AS document, len(words) AS word_count
FROM documents"""

VOCABULARY = f"""WITH {_TERM_CTES}
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id, doc_count, total_count, idf FROM kept"""

TERM_COUNTS = f"WITH {_TERM_CTES} SELECT * FROM counts"

TFIDF = f"""WITH {_TERM_CTES}
SELECT review_id, sentence_idx, term,
       term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY review_id, sentence_idx))
           AS weight
FROM uses JOIN kept USING (term)"""

TOPIC_TOP_TERMS = (
    f"WITH {_TERM_CTES} SELECT *, {TOPIC_TO_ASPECT_SQL} AS aspect FROM ranked"
)

TOPIC_COHERENCE = f"""WITH {_TERM_CTES},
together AS (
    SELECT a.term AS first_term, b.term AS second_term, count(*) AS sentences
    FROM counts a JOIN counts b USING (review_id, sentence_idx) GROUP BY ALL)
SELECT a.topic, count(*) AS pair_count, avg(ln((coalesce(sentences, 0) + 1) / a.doc_count)) AS coherence
FROM ranked a JOIN ranked b ON a.topic = b.topic AND a.rank < b.rank
LEFT JOIN together ON first_term = a.term AND second_term = b.term GROUP BY ALL"""

SIGNATURE_NOUNS = f"""WITH {_TERM_CTES},
weighted AS (
    SELECT business_id, term, count(*) AS sentence_count,
           count(*) * (ln((1 + (SELECT count(DISTINCT business_id) FROM documents))
                          / (1 + count(*) OVER (PARTITION BY term))) + 1) AS weight,
           avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_score
    FROM uses JOIN documents USING (review_id, sentence_idx)
    WHERE business_id IS NOT NULL GROUP BY business_id, term)
SELECT business_id,
       row_number() OVER (PARTITION BY business_id ORDER BY round(weight, 9) DESC, term)::INT AS rank,
       term, sentence_count, weight, mean_score
FROM weighted QUALIFY rank <= 5"""

FREQUENT_NOUN_SETS = f"""WITH RECURSIVE {_TERM_CTES},
holders AS (
    SELECT review_id, sentence_idx, '' AS terms, '' AS last_term, 0 AS set_size FROM documents
    UNION ALL
    SELECT review_id, sentence_idx, trim(terms || ' ' || term), term, set_size + 1
    FROM holders JOIN counts USING (review_id, sentence_idx) WHERE term > last_term
    QUALIFY 500 * count(*) OVER (PARTITION BY terms, term) >= (SELECT count(*) FROM documents))
SELECT terms, set_size, count(*) AS sentence_count, count(*) / (SELECT count(*) FROM documents) AS support
FROM holders WHERE set_size > 0 GROUP BY terms, set_size"""
