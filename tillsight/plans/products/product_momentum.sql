-- uses: sold
SELECT stock_code, recent / 1e4 AS last_3m_revenue, before / 1e4 AS prev_3m_revenue,
       CASE WHEN before > 0 THEN round_even(10000 * (recent - before) / before, 0) / 100
            WHEN recent > 0 THEN 100 ELSE 0 END AS revenue_change_pct
FROM (
    SELECT stock_code,
           coalesce(sum(ticks) FILTER (invoice_ts >= latest - INTERVAL 3 MONTH), 0) AS recent,
           coalesce(sum(ticks) FILTER (invoice_ts >= latest - INTERVAL 6 MONTH), 0) - recent
               AS before
    FROM (SELECT *, max(invoice_ts) OVER () AS latest FROM sold) GROUP BY stock_code
)
