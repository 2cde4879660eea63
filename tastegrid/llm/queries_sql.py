"""DuckDB reference SQL for testing the corpus queries that have exact results."""


def _shingles(table: str, key: str, words_expr: str) -> str:
    """Build SQL for each row's distinct five-word shingles. Rows with one to four words yield a single shingle."""
    return f"""
        SELECT DISTINCT {key}, unnest(
            [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]
        ) AS shingle
        FROM (SELECT {key}, {words_expr} AS words FROM {table})
        WHERE len(words) > 0
    """


_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WHITESPACE_TOKENS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = r"regexp_extract_all(lower(text), '[\pL\pN\pM]+')"

NEAR_DUPLICATE_CLASSES = f"""
    WITH RECURSIVE
    shingles AS ({_shingles("documents", "doc_id", _WHITESPACE_TOKENS)}),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ),
    links AS (
        SELECT source, target
        FROM shared JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
        WHERE 100 * common >= 80 * (a.size + b.size - common)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sizes
        UNION
        SELECT doc_id, target FROM reached JOIN links ON other = source
    )
    SELECT doc_id, size AS n_shingles, min(other) AS component_id
    FROM reached JOIN sizes USING (doc_id)
    GROUP BY ALL
"""

BENCHMARK_LEAKS = f"""
    WITH
    in_documents AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
        ) AS shingle
        FROM (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
            (SELECT DISTINCT least(len({_ALPHANUMERIC_TOKENS}), 5) AS width FROM benchmark)
    ),
    in_items AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM ({_shingles("benchmark", "item_id", _ALPHANUMERIC_TOKENS)})
    )
    SELECT doc_id, item_id, count(*) AS shared_shingles, count(*) / size AS containment
    FROM in_documents JOIN in_items USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING 100 * count(*) >= 80 * size
"""

WEB_ARCHIVE_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
            CASE WHEN strlen(payload) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END
                AS refers_to
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM payloads
"""
