-- uses: sold
SELECT stock_code, month AS peak_month, monthname(min(date)) AS peak_month_name,
       sum(ticks) / 1e4 AS peak_revenue
FROM sold GROUP BY stock_code, description, month
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY sum(ticks) DESC, description, month) = 1
