-- uses: sold
SELECT coalesce(sum(ticks), 0) / 1e4 AS total_revenue FROM sold
