-- uses: sold
WITH in_baskets AS (
    SELECT * FROM (SELECT DISTINCT country, invoice, stock_code AS item FROM sold)
    WHERE country IS NOT NULL QUALIFY count(*) OVER (PARTITION BY country, invoice) >= 2
), totals AS (
    SELECT country, count(DISTINCT invoice) AS n_baskets FROM in_baskets GROUP BY country
), entries AS (
    SELECT * FROM in_baskets JOIN totals USING (country)
    QUALIFY count(*) OVER (PARTITION BY country, item) >= greatest(20, n_baskets / 100)
), counted AS (
    SELECT country, [item] AS items, count(*) AS n FROM entries GROUP BY country, item
    UNION ALL
    SELECT country, [a.item, b.item], count(*)
    FROM entries a JOIN entries b USING (country, invoice)
    WHERE a.item < b.item GROUP BY country, a.item, b.item
    UNION ALL
    SELECT country, [a.item, b.item, c.item], count(*)
    FROM entries a JOIN entries b USING (country, invoice) JOIN entries c USING (country, invoice)
    WHERE a.item < b.item AND b.item < c.item GROUP BY country, a.item, b.item, c.item
), frequent AS (
    FROM counted JOIN totals USING (country) WHERE n >= greatest(20, n_baskets / 100)
)
SELECT s.country, a.items AS antecedents, c.items AS consequents, s.n_baskets,
       s.n AS transaction_count, s.n / s.n_baskets AS support, s.n / a.n AS confidence,
       s.n * s.n_baskets / (a.n * c.n) AS lift
FROM frequent s
JOIN frequent a ON a.country = s.country AND list_has_all(s.items, a.items)
JOIN frequent c
  ON c.country = s.country AND c.items = [x FOR x IN s.items IF NOT list_contains(a.items, x)]
WHERE confidence >= 0.2 AND lift >= 1.5
