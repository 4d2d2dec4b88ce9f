-- uses: plain_words
WITH items AS (
    SELECT *, least(len(words), 13) AS width FROM plain_words WHERE is_item AND len(words) > 0
),
sized AS (
    SELECT * FROM items
    UNION ALL SELECT * FROM plain_words, (SELECT DISTINCT width FROM items) WHERE NOT is_item
),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM sized
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
),
quoting AS (
    SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM plain_words LEFT JOIN quoting USING (id) WHERE NOT is_item
