-- uses: sold
SELECT coalesce(round_even(sum(ticks) / (100 * count(DISTINCT invoice)), 0) / 100, 0)
           AS average_order_value
FROM sold
