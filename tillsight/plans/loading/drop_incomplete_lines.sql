SELECT * FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL
  AND description IS NOT NULL AND invoice_ts IS NOT NULL
