-- uses: sold
SELECT month, monthname(min(date)) AS month_name, sum(ticks) / 1e4 AS total_revenue,
       avg(ticks) / 1e4 AS avg_line_revenue,
       round_even(round(1000 * avg(ticks) / avg(avg(ticks)) OVER (), 9), 0) / 10 AS index_vs_avg,
       month IN (11, 12, 1, 2) AS is_peak,
       CASE month WHEN 11 THEN 'Pre-Christmas' WHEN 12 THEN 'Christmas'
                  WHEN 1 THEN 'New Year Sale' WHEN 2 THEN 'Valentine' ELSE '' END AS peak_label
FROM sold GROUP BY month
