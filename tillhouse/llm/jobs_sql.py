"""DuckDB queries for the job output columns that can be derived from the ``documents`` table alone."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SURFACE_COUNTS = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body, {_WORDS_EXPR} AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
places AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS three
    FROM places WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
),
repeats AS (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
covered AS (SELECT row_no, count(DISTINCT place + step) AS repeated FROM repeats, range(3) steps(step) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""

SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_EXPR}) AS size FROM documents),
sources AS (
    SELECT source, CAST(sum(size) AS bigint) AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT *, (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER () - sum(source_size) OVER still_open))
              / sum(weight) OVER still_open AS per_weight
    FROM sources
    WINDOW still_open AS (ORDER BY source_size / weight, source ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
targets AS (SELECT *, least(weight * max(per_weight) OVER (), 2 * source_size) AS target FROM levels)
SELECT doc_id, size, source_size, target FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
"""
