-- uses: sold
WITH cancellations AS (
    SELECT customer_id, stock_code, invoice_ts, abs(quantity) AS units
    FROM (SELECT DISTINCT * FROM invoice_lines)
    WHERE invoice ILIKE 'c%' AND quantity <> 0 AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL
), purchases AS (
    SELECT customer_id, stock_code, invoice_ts, sum(quantity) AS units, sum(ticks) AS ticks,
           lead(invoice_ts) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_ts) AS next_ts
    FROM sold GROUP BY customer_id, stock_code, invoice_ts
), undone AS (
    SELECT stock_code, units, ticks, least(units, (
        SELECT coalesce(sum(c.units), 0) FROM cancellations c
        WHERE c.customer_id = p.customer_id AND c.customer_id <> 'UNKNOWN'
          AND c.stock_code = p.stock_code AND c.invoice_ts >= p.invoice_ts
          AND (p.next_ts IS NULL OR c.invoice_ts < p.next_ts)
    )) AS lost, 0 AS cancelled
    FROM purchases p
    UNION ALL SELECT stock_code, 0, 0, 0, units FROM cancellations
)
SELECT stock_code, sum(units)::BIGINT AS gross_units, sum(ticks) / 1e4 AS gross_revenue,
       sum(cancelled)::BIGINT AS cancelled_units, sum(lost)::BIGINT AS matched_units,
       sum(cancelled - lost)::BIGINT AS unmatched_units, sum(units - lost)::BIGINT AS net_units,
       sum(ticks * (units - lost) / greatest(units, 1)) / 1e4 AS net_revenue
FROM undone GROUP BY stock_code
