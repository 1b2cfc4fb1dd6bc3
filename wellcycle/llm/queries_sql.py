"""Brute-force DuckDB equivalents of the corpus queries that SQL can express, run against views named after the tables."""

from functools import reduce

from wellcycle.llm.boilerplate import BOILERPLATE_RATIO
from wellcycle.llm.decontamination import WORD_PATTERN
from wellcycle.llm.webpages import HTML_ENTITIES, INLINE_TAG_PATTERN, LINE_BREAK_PATTERN


def _ascii_lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_VISIBLE_TEXT_SQL = reduce(
    lambda expr, entity: f"replace({expr}, '{entity}', chr({ord(HTML_ENTITIES[entity])}))",
    HTML_ENTITIES,
    f"regexp_replace(regexp_replace(coalesce(html, ''), '{LINE_BREAK_PATTERN}', chr(10), 'g'), '{INLINE_TAG_PATTERN}', '', 'g')",
)

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT row_number() OVER () AS item, words, least(len(words), 5) AS width
    FROM (SELECT regexp_extract_all(lower(text), '{WORD_PATTERN}') AS words FROM (SELECT DISTINCT item_id, text FROM benchmark))
    WHERE len(words) > 0
), item_shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY item) AS size FROM (
        SELECT DISTINCT item,
            unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
        FROM items)
), document_shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '{WORD_PATTERN}') AS words FROM documents),
        (SELECT DISTINCT width FROM items)
), contained AS (
    SELECT doc_id, count(*) / size AS containment
    FROM document_shingles JOIN item_shingles USING (shingle)
    GROUP BY doc_id, item, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, n IS NOT NULL AS contaminated, coalesce(n, 0) AS n_items, coalesce(best, 0) AS containment
FROM documents LEFT JOIN (SELECT doc_id, count(*) AS n, max(containment) AS best FROM contained GROUP BY doc_id)
    USING (doc_id)
"""

PAGES_WITHOUT_BOILERPLATE = f"""
WITH sited AS (
    SELECT page_id, {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        [trim(piece, ' ' || chr(9) || chr(13)) FOR piece IN string_split({_VISIBLE_TEXT_SQL}, chr(10))] AS pieces
    FROM pages
), lines AS (
    SELECT * FROM (SELECT page_id, host, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place FROM sited)
    WHERE line != ''
), judged AS (
    SELECT page_id, line, place,
        host != '' AND holders > 1 AND holders / total > {BOILERPLATE_RATIO} AS dropped
    FROM lines
    JOIN (SELECT host, line, count(DISTINCT page_id) AS holders FROM lines GROUP BY host, line) USING (host, line)
    JOIN (SELECT host, count(*) AS total FROM sited GROUP BY host) USING (host)
)
SELECT page_id, host, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
    count(line) AS n_lines, count(*) FILTER (dropped) AS n_dropped
FROM sited LEFT JOIN judged USING (page_id)
GROUP BY page_id, host
"""

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, if(len(words) = 0, [], list_sort(list_distinct(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]))) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_ascii_lower("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id
FROM sets
"""

EXACT_COPY_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_ascii_lower("text")} AS content FROM documents)
WINDOW equal AS (PARTITION BY content)
"""
