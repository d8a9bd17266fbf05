-- uses: sold
SELECT week_start, week_start || '/' || (week_start + 6) AS week_label,
       sum(ticks) / 1e4 AS revenue, count(DISTINCT invoice) AS orders
FROM (SELECT *, date - day_of_week AS week_start FROM sold) GROUP BY week_start
