-- uses: rfm_segments
SELECT segment, count(*) AS n_customers,
       round_even(10 * sum(recency_days) / count(*), 0) / 10 AS avg_recency_days,
       round_even(10 * sum(frequency) / count(*), 0) / 10 AS avg_frequency,
       round_even(sum(ticks) / (1000 * count(*)), 0) / 10 AS avg_monetary,
       sum(ticks) / 1e4 AS total_revenue,
       round_even(10000 * sum(ticks) / sum(sum(ticks)) OVER (), 0) / 100 AS revenue_pct
FROM (SELECT *, (monetary * 1e4)::HUGEINT AS ticks FROM rfm_segments) GROUP BY segment
