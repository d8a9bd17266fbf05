-- uses: sold
SELECT grain, period, sum(ticks) / 1e4 AS revenue, sum(quantity)::BIGINT AS total_units,
       count(DISTINCT invoice) AS orders,
       count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS customers,
       count(DISTINCT stock_code) AS products
FROM (
    SELECT *, unnest(['month', 'year', 'all']) AS grain,
           unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
    FROM sold
)
GROUP BY grain, period
