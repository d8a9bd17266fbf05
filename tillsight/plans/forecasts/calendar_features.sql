-- uses: weekly_series
SELECT *, month(week_start)::INT AS month, quarter(week_start)::INT AS quarter,
       week(week_start)::INT AS week_of_year, (quarter(week_start) = 4)::INT AS is_q4,
       sin(2 * pi() * week_of_year / 52) AS sin_52, cos(2 * pi() * week_of_year / 52) AS cos_52,
       sin(2 * pi() * week_of_year / 26) AS sin_26, cos(2 * pi() * week_of_year / 26) AS cos_26
FROM weekly_series
