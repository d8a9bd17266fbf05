-- uses: rfm_values
SELECT customer_id, recency_days,
       CASE WHEN recency_days <= cuts[1] THEN 4 WHEN recency_days <= cuts[2] THEN 3
            WHEN recency_days <= cuts[3] THEN 2 ELSE 1 END AS r_score
FROM (SELECT *, quantile_cont(recency_days, [0.25, 0.5, 0.75]) OVER () AS cuts FROM rfm_values)
