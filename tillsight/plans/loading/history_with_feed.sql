SELECT * EXCLUDE (from_feed), bool_and(from_feed) AS is_new,
       (quantity * unit_price * 10000)::HUGEINT AS ticks
FROM (
    SELECT *, false AS from_feed FROM invoice_lines
    UNION ALL
    SELECT * EXCLUDE (message_id, sent_at), true FROM invoice_feed
)
WHERE invoice NOT ILIKE 'c%' AND quantity >= 1 AND unit_price >= 0.01
  AND stock_code IS NOT NULL AND description IS NOT NULL AND invoice_ts IS NOT NULL
GROUP BY ALL
