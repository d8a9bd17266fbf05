SELECT *,
       CASE WHEN row_number() OVER (PARTITION BY invoice, stock_code, description, quantity,
                                    invoice_ts, unit_price, customer_id, country) > 1
                 THEN 'duplicate'
            WHEN invoice ILIKE 'c%' THEN 'cancelled'
            WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
            WHEN unit_price IS NULL OR unit_price < 0.01 THEN 'bad_price'
            WHEN description IS NULL THEN 'missing_description'
            WHEN invoice IS NULL OR stock_code IS NULL OR invoice_ts IS NULL THEN 'missing_key'
       END AS reason
FROM invoice_lines
