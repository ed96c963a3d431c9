"""Brute-force DuckDB reference SQL for testing the corpus queries that have an exact expected result."""

NGRAM_JACCARD_JOIN = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first:first + 4], ' ')
        FOR first IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

WARC_ROUND_TRIP = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex FROM pages
), ranked AS (
    SELECT *, row_number() OVER same = 1 AS is_response, first(page_id) OVER same AS response_id
    FROM hashed WINDOW same AS (PARTITION BY hex ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
    -- Five hexadecimal digits are four digits of base 32.
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(hex, 1 + digit // 4 * 5, 5))::BIGINT >> (15 - digit % 4 * 5) & 31)]
        FOR digit IN range(32)], '') AS payload_digest,
    if(is_response, 'response', 'revisit') AS record_type,
    if(is_response, NULL, response_id) AS refers_to
FROM ranked
"""
