"""DuckDB SQL equivalents of the `upkeep` queries."""

_CSV_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 5) + "$"

INGEST_BUSINESS_CSV = rf"""
WITH lines AS (
    SELECT line_id, regexp_matches(line, '{_CSV_RECORD_PATTERN}') AS well_formed,
           regexp_extract(line, '{_CSV_RECORD_PATTERN}', ['a', 'b', 'c', 'd', 'e']) AS raw
    FROM business_feed WHERE line NOT IN ('', 'business_id,name,categories,latitude,longitude')),
unquoted AS (
    SELECT *, [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
               FOR field IN [raw.a, raw.b, raw.c, raw.d, raw.e]] AS f
    FROM lines),
judged AS (
    SELECT line_id,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN f[1] IS NULL THEN 'no_id'
                WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') OR abs(try_cast(f[4] AS DOUBLE)) > 90
                  OR NOT regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?') OR abs(try_cast(f[5] AS DOUBLE)) > 180
                THEN 'bad_coordinate' END AS problem,
           if(problem IS NULL, f, NULL) AS good
    FROM unquoted)
SELECT line_id, good[1] AS business_id, good[2] AS name, good[3] AS categories,
       good[4]::DOUBLE AS latitude, good[5]::DOUBLE AS longitude, problem
FROM judged"""

UPSERT_BUSINESSES = f"""
WITH latest AS (
    SELECT * EXCLUDE (line_id, problem) FROM ({INGEST_BUSINESS_CSV}) WHERE problem IS NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id))
SELECT *, 'kept' AS origin FROM businesses ANTI JOIN latest USING (business_id)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN businesses USING (business_id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN businesses USING (business_id)"""

VALIDATE_REVIEWS = r"""
SELECT review_id, count(*) AS copies,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN r.business_id IS NULL THEN 'no_business'
            WHEN b.business_id IS NULL THEN 'unknown_business'
            WHEN NOT coalesce(contains(categories, 'Restaurants'), false) THEN 'not_restaurant'
            WHEN regexp_replace(coalesce(text, ''), '[^\x00-\x7F]|[. \t\n\x0B\f\r]', '', 'g') = ''
            THEN 'no_text'
            ELSE 'ok' END AS status
FROM reviews r LEFT JOIN businesses b ON r.business_id = b.business_id GROUP BY ALL"""

MERGE_REVIEW_CHANGES = """
WITH winners AS (
    SELECT * FROM review_changes
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT review_id, user_id, business_id, text, stars, posted_at, change_id FROM winners WHERE NOT deleted
UNION ALL SELECT DISTINCT *, NULL FROM reviews ANTI JOIN winners USING (review_id)"""
