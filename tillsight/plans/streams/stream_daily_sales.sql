-- uses: stream_clean_transactions
SELECT date, sum(revenue)::DOUBLE AS revenue, sum(quantity)::BIGINT AS total_units,
       count(DISTINCT invoice) AS orders
FROM stream_clean_transactions GROUP BY date
