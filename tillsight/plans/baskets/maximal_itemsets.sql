-- uses: baskets
WITH RECURSIVE entries AS (
    SELECT invoice, unnest(items) AS item, greatest(20, count(*) OVER () / 100) AS needed
    FROM baskets
), holders AS (
    SELECT invoice, [item] AS items FROM entries
    QUALIFY count(*) OVER (PARTITION BY item) >= needed
    UNION ALL
    SELECT invoice, list_append(h.items, item) FROM holders h JOIN entries USING (invoice)
    WHERE item > h.items[-1]
    QUALIFY count(*) OVER (PARTITION BY h.items, item) >= needed
), frequent AS (
    SELECT items, count(*) AS n FROM holders WHERE len(items) >= 2 GROUP BY items
)
SELECT items, len(items)::INT AS n_items, n AS transaction_count,
       n / (SELECT count(*) FROM baskets) AS support
FROM frequent f
WHERE NOT EXISTS (FROM frequent g WHERE len(g.items) > len(f.items)
                                    AND list_has_all(g.items, f.items))
