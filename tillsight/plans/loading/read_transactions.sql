WITH split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),){8}')
                THEN [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-3], '""', '"')
                                  ELSE f[1:-2] END, '')
                      FOR f IN regexp_extract_all(raw_line || ',', '(?:"(?:[^"]|"")*"|[^,]*),')]
           END AS fields
    FROM invoice_exports
    WHERE raw_line <> '' AND NOT regexp_full_match(raw_line,
        '\x{FEFF}?Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country')
)
SELECT file_name, line_no, fields[1] AS invoice, fields[2] AS stock_code, fields[3] AS description,
       CASE WHEN regexp_full_match(fields[4], ' *[+-]?\d+ *')
            THEN TRY_CAST(trim(fields[4]) AS BIGINT) END AS quantity,
       CASE WHEN regexp_full_match(fields[5], ' *\d{4}-\d\d-\d\d( \d\d:\d\d(:\d\d)?)? *')
            THEN try_strptime(trim(fields[5]), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
       END AS invoice_ts,
       CASE WHEN regexp_full_match(fields[6], ' *[+-]?\d+(\.\d+)? *')
            THEN TRY_CAST(trim(fields[6]) AS DECIMAL(18, 4)) END AS unit_price,
       fields[7] AS customer_id, fields[8] AS country, fields IS NULL AS is_malformed
FROM split
