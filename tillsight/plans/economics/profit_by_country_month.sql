-- uses: line_economics
SELECT ['country_month', 'country', 'month', 'all'][1 + grouping(country, year_month)] AS level,
       country, year_month,
       sum(l.revenue::DECIMAL(30, 6))::DOUBLE AS revenue,
       sum(l.estimated_cogs::DECIMAL(30, 6))::DOUBLE AS estimated_cogs,
       sum(l.gross_profit::DECIMAL(30, 6))::DOUBLE AS gross_profit,
       100 * fsum(l.gross_profit) / fsum(l.revenue) AS gross_margin_pct,
       count(DISTINCT invoice) AS orders,
       count(DISTINCT nullif(customer_id, 'UNKNOWN')) AS customers
FROM (SELECT *, strftime(invoice_ts, '%Y-%m') AS year_month FROM line_economics) l
GROUP BY CUBE (country, year_month) HAVING count(*) > 0
