"""Brute-force DuckDB reference queries for testing the corpus jobs on small tables."""

_WORDS_CTE = r"""
split AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed_words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
"""

_LINES_CTE = """
placed_lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
)
"""


def _build_windows_cte(width: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS content
    FROM placed_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {width}
)
"""


WORDS_AFTER_SUBSTRING_DEDUP = f"""
WITH {_WORDS_CTE}, {_build_windows_cte(50)},
repeated AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
removed AS (SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed_words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

LINES_AFTER_DEDUP = rf"""
WITH {_LINES_CTE},
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM placed_lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

BASE_QUALITY_MEASURES = rf"""
WITH {_WORDS_CTE}, {_LINES_CTE}, {_build_windows_cte(8)},
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
),
doubled AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_doubled
    FROM placed_lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_doubled, 0) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN doubled USING (doc_id)
"""

SOURCE_SIZES = f"""
WITH {_WORDS_CTE}
SELECT doc_id, len(words) AS size, (sum(len(words)) OVER (PARTITION BY source))::BIGINT AS source_size FROM split
"""
