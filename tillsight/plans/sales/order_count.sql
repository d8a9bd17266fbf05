-- uses: sold
SELECT count(DISTINCT invoice) AS total_orders FROM sold
