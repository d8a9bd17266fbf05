SELECT * REPLACE (coalesce(customer_id, 'UNKNOWN') AS customer_id),
       (quantity * unit_price)::DECIMAL(38, 4) AS revenue,
       invoice_ts::DATE AS date,
       year(invoice_ts)::INT AS year,
       month(invoice_ts)::INT AS month,
       week(invoice_ts)::INT AS week,
       (isodow(invoice_ts) - 1)::INT AS day_of_week,
       dayname(invoice_ts) AS day_name,
       hour(invoice_ts)::INT AS hour
FROM (SELECT DISTINCT * FROM invoice_lines)
WHERE invoice NOT ILIKE 'c%' AND quantity >= 1 AND unit_price >= 0.01
  AND stock_code IS NOT NULL AND description IS NOT NULL AND invoice_ts IS NOT NULL
