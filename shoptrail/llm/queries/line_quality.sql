WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeated_runs AS (
    SELECT doc_id, place FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated_runs, range(3) AS steps(step) GROUP BY doc_id
), raw_lines AS (
    SELECT doc_id, source, host_pages, unnest(string_split(text, chr(10))) AS line FROM texts
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size,
        regexp_replace(lower(line), '[^\pL\pM]+', '', 'g') AS letters
    FROM raw_lines
), counted_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, letters) AS pages FROM lines
), judged_lines AS (
    SELECT *, letters <> '' AND (pages > 10 OR pages >= 4 AND 100 * pages > 30 * host_pages) AS goes
    FROM counted_lines
), line_totals AS (
    SELECT doc_id,
        count(*) FILTER (size > 0) - count(DISTINCT line) FILTER (size > 0) AS n_dup_lines,
        count(*) FILTER (goes) AS n_lines_removed,
        coalesce(sum(size) FILTER (goes), 0)::BIGINT AS n_words_removed
    FROM judged_lines GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, n_lines_removed, n_words_removed
    FROM texts JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT * EXCLUDE (n_lines_removed, n_words_removed),
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - n_words_removed >= greatest(20, n_words / 4) AS kept,
    n_lines_removed, n_words_removed
FROM measures
