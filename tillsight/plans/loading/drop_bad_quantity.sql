SELECT * FROM invoice_lines WHERE quantity >= 1
