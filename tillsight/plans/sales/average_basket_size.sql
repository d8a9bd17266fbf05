-- uses: sold
SELECT coalesce(round_even(100 * sum(n_codes) / count(*), 0) / 100, 0) AS average_basket_size
FROM (SELECT count(DISTINCT stock_code) AS n_codes FROM sold GROUP BY invoice)
