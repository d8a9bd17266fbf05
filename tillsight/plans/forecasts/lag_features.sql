-- uses: weekly_series
SELECT * EXCLUDE (n_lags),
       CASE WHEN n_lags >= 1 THEN lag(revenue, 1) OVER in_time END AS lag_1,
       CASE WHEN n_lags >= 2 THEN lag(revenue, 2) OVER in_time END AS lag_2,
       CASE WHEN n_lags >= 3 THEN lag(revenue, 3) OVER in_time END AS lag_3,
       CASE WHEN n_lags >= 4 THEN lag(revenue, 4) OVER in_time END AS lag_4
FROM (SELECT *, least(4, count(*) OVER (PARTITION BY series_key) // 4) AS n_lags FROM weekly_series)
WINDOW in_time AS (PARTITION BY series_key ORDER BY t)
QUALIFY t >= n_lags
