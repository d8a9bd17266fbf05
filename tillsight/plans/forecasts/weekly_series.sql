-- uses: sold
SELECT series_key, week_start,
       (row_number() OVER (PARTITION BY series_key ORDER BY week_start) - 1)::INT AS t,
       sum(ticks) / 1e4 AS revenue
FROM (SELECT unnest(['total', 'product:' || stock_code]) AS series_key,
             date - day_of_week AS week_start, ticks FROM sold)
GROUP BY series_key, week_start
