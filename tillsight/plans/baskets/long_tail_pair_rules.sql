-- uses: baskets
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n
    FROM (SELECT invoice, unnest(items) AS item, count(*) OVER () AS n_baskets FROM baskets)
    QUALIFY n >= 20
)
SELECT a.item AS antecedent, c.item AS consequent, count(*) AS transaction_count,
       count(*) / a.n_baskets AS support, count(*) / a.n AS confidence,
       count(*) * a.n_baskets / (a.n * c.n) AS lift
FROM entries a JOIN entries c ON a.invoice = c.invoice AND a.item <> c.item
GROUP BY a.item, c.item, a.n, c.n, a.n_baskets
HAVING transaction_count >= 20 AND confidence >= 0.2 AND lift >= 1.5
