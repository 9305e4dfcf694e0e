WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL
        SELECT item_id, true, text FROM benchmark
    )
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
        array_to_string(words[start:start + 12], ' ') AS phrase
    FROM texts, range(1, greatest(len(words) - 12, 1) + 1) AS starts(start)
    WHERE is_item AND len(words) > 0
), words AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts WHERE NOT is_item
), ahead AS (
    SELECT id, place, list(word) OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM words
), phrases AS (
    SELECT id, place, width, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows)
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM phrases JOIN windows USING (width, phrase)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
