WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
sought AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([array_to_string(words[i:i + 12], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS passage
    FROM split
    WHERE doc_id IS NULL AND len(words) > 0
),
offered AS (
    SELECT doc_id,
        unnest(generate_series(1, len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM split, (SELECT DISTINCT width FROM sought)
    WHERE doc_id IS NOT NULL
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM offered JOIN sought USING (passage)
)
SELECT doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT hit_words.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hit_words.item_id, ',' ORDER BY hit_words.item_id), ''))
        AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hit_words USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
