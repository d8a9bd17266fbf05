-- uses: sold
SELECT coalesce(sum(quantity), 0)::BIGINT AS total_units_sold FROM sold
