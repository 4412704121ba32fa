-- The base measurements of every document, and whether it fails a base rule.
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text FROM documents
), worded AS MATERIALIZED (
    SELECT *,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), tokens AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), phrases AS (
    SELECT row, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM tokens
    WINDOW text AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT row, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1
), covered AS (
    SELECT row, count(DISTINCT place) AS n_covered
    FROM (SELECT row, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (row)
