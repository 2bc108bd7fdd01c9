WITH texts AS (
    SELECT
        is_item,
        id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
items AS (
    SELECT id, words, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
),
item_windows AS (
    SELECT DISTINCT id AS item_id, array_to_string(words[first:first + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first FROM items)
),
doc_words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first
    FROM texts
    WHERE NOT is_item
),
doc_windows AS (
    SELECT doc_id, first, size, array_to_string(ahead[1:size], ' ') AS phrase
    FROM (
        SELECT
            *,
            list(word) OVER (
                PARTITION BY doc_id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
            ) AS ahead
        FROM doc_words
    )
    JOIN (SELECT DISTINCT size FROM items) ON size <= len(ahead)
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT place) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
        FROM doc_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
