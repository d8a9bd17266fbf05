-- uses: sold, average_order_value, average_basket_size, repeat_rate, product_performance
WITH months AS (
    SELECT year, month, sum(ticks) AS ticks, lag(sum(ticks)) OVER (ORDER BY year, month) AS before
    FROM sold GROUP BY year, month
)
SELECT min(date) AS period_start, max(date) AS period_end,
       date_sub('day', min(invoice_ts), max(invoice_ts))::INT AS period_days,
       round_even(coalesce(sum(ticks), 0) / 100, 0) / 100 AS total_revenue,
       count(DISTINCT invoice) AS total_orders,
       coalesce(sum(quantity), 0)::BIGINT AS total_units_sold,
       count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS total_customers,
       count(DISTINCT stock_code) AS total_products,
       (FROM average_order_value) AS average_order_value,
       (FROM average_basket_size) AS average_basket_size,
       (SELECT r.repeat_rate_pct FROM repeat_rate r) AS repeat_rate_pct,
       coalesce((SELECT round_even(10000 * (m.ticks - before) / before, 0) / 100
                 FROM months m ORDER BY m.year DESC, m.month DESC LIMIT 1), 0)
           AS revenue_growth_mom_pct,
       coalesce((SELECT s.country FROM sold s WHERE s.country IS NOT NULL GROUP BY s.country
                 ORDER BY sum(s.ticks) DESC, s.country LIMIT 1), 'N/A') AS top_country,
       coalesce((SELECT list(p ORDER BY p.rank)
                 FROM (SELECT rank, stock_code, description, total_revenue, total_units, n_orders
                       FROM product_performance WHERE rank <= 10) p), []) AS top_products
FROM sold
