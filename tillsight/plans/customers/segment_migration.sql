-- uses: rfm_segments
WITH known AS (
    SELECT *, invoice_ts >= (SELECT max(invoice_ts) - INTERVAL 3 MONTH FROM sold) AS is_recent
    FROM sold WHERE customer_id <> 'UNKNOWN'
), earlier AS (
    SELECT customer_id,
           date_sub('day', max(invoice_ts), max(max(invoice_ts)) OVER ()) AS silence,
           ceil(4 * percent_rank() OVER (ORDER BY count(DISTINCT invoice), customer_id)) AS f_score
    FROM known WHERE NOT is_recent GROUP BY customer_id
), segmented AS (
    SELECT customer_id,
           (CASE WHEN silence <= cuts[1] THEN ['New Customers', 'Potential Loyalists', 'Champions']
                 WHEN silence <= cuts[2]
                     THEN ['New Customers', 'Potential Loyalists', 'Loyal Customers']
                 WHEN silence <= cuts[3] THEN ['About To Sleep', 'Needs Attention', 'At Risk']
                 ELSE ['Lost Customers', 'Hibernating', 'Cant Lose Them']
            END)[least(3, greatest(1, f_score))::INT] AS was
    FROM (SELECT *, quantile_cont(silence, [0.25, 0.5, 0.75]) OVER () AS cuts FROM earlier)
)
SELECT coalesce(was, 'Not Yet A Customer') AS from_segment, segment AS to_segment,
       count(DISTINCT customer_id) AS n_customers,
       coalesce(sum(ticks) FILTER (is_recent), 0) / 1e4 AS recent_revenue
FROM known JOIN rfm_segments USING (customer_id) LEFT JOIN segmented USING (customer_id)
GROUP BY from_segment, to_segment
