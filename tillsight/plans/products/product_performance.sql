-- uses: sold
WITH codes AS (
    SELECT stock_code, sum(quantity) / count(DISTINCT invoice) AS avg_qty_per_order
    FROM sold GROUP BY stock_code
)
SELECT stock_code, description, sum(quantity)::BIGINT AS total_units,
       sum(ticks) / 1e4 AS total_revenue, count(DISTINCT invoice) AS n_orders,
       count(DISTINCT customer_id) AS n_customers, avg(unit_price) AS avg_unit_price,
       avg_qty_per_order,
       round_even(1000000 * sum(ticks) / sum(sum(ticks)) OVER (), 0) / 1e4
           AS revenue_contribution_pct,
       row_number() OVER (ORDER BY sum(ticks) DESC, stock_code, description) AS rank
FROM sold JOIN codes USING (stock_code) GROUP BY stock_code, description, avg_qty_per_order
