-- uses: sold
SELECT invoice, list_sort(list(DISTINCT stock_code)) AS items,
       count(DISTINCT stock_code)::INT AS n_items
FROM sold GROUP BY invoice HAVING n_items >= 2
