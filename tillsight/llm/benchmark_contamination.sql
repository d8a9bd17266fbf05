WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, n_words, place,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS onward
    FROM (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
                 unnest(range(len(words))) AS place FROM texts)
), windows AS (
    SELECT DISTINCT id AS item_id, onward FROM places
    WHERE is_item AND len(onward) = least(n_words, 13)
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM places
    JOIN (SELECT DISTINCT len(onward) AS size FROM windows) ON len(places.onward) >= size
    JOIN windows ON places.onward[:size] = windows.onward
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT hit) AS n, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
