WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION SELECT 'item', item_id, text FROM benchmark)
), phrases AS (
    SELECT DISTINCT coalesce(id::VARCHAR, '') AS item_id, least(len(words), 10) AS size,
        unnest(list_transform(range(greatest(len(words) - 9, 1)),
                              lambda i: array_to_string(words[i + 1:i + 10], ' '))) AS phrase
    FROM texts WHERE side = 'item' AND len(words) > 0
), runs AS (
    SELECT id, size, unnest(range(len(words))) AS place,
        unnest(list_transform(range(len(words)),
                              lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT size FROM phrases) WHERE side = 'document'
), hits AS (
    SELECT id, count(DISTINCT place + step) AS n, list_sort(list(DISTINCT item_id)) AS items
    FROM runs JOIN phrases USING (size, phrase) JOIN range(10) steps (step) ON step < size
    GROUP BY id
)
SELECT id AS doc_id,
    len(words) AS n_words,
    coalesce(n, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE side = 'document'
