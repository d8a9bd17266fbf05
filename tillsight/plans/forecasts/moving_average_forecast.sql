-- uses: weekly_series
SELECT series_key, step, last_week + 7 * step AS week_start, last_week + 7 * step + 6 AS week_end,
       forecast_revenue
FROM (SELECT series_key, unnest(range(1, 9))::INT AS step, max(week_start) AS last_week,
             list_avg(arg_max(revenue, t, 4)) AS forecast_revenue
      FROM weekly_series GROUP BY series_key)
