SELECT * FROM invoice_lines WHERE invoice IS NULL OR invoice NOT ILIKE 'c%'
