-- uses: baskets
WITH entries AS (
    SELECT * FROM (SELECT invoice, unnest(items) AS item FROM baskets)
    QUALIFY 100 * count(*) OVER (PARTITION BY item) >= (SELECT count(*) FROM baskets)
), counted AS (
    SELECT [item] AS items, count(*) AS n FROM entries GROUP BY item
    UNION ALL
    SELECT [a.item, b.item], count(*) FROM entries a JOIN entries b USING (invoice)
    WHERE a.item < b.item GROUP BY a.item, b.item
    UNION ALL
    SELECT [a.item, b.item, c.item], count(*)
    FROM entries a JOIN entries b USING (invoice) JOIN entries c USING (invoice)
    WHERE a.item < b.item AND b.item < c.item GROUP BY a.item, b.item, c.item
)
SELECT items, len(items)::INT AS n_items, n AS transaction_count,
       n / (SELECT count(*) FROM baskets) AS support
FROM counted WHERE 100 * n >= (SELECT count(*) FROM baskets)
