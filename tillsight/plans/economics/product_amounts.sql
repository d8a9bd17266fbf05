-- uses: cost_ratio
SELECT *, round_even(ticks * (100 * estimated_cost_ratio)::INT / 1e4, 0)::HUGEINT AS cost_cents,
       round_even((ticks - 100 * cost_cents) / 100, 0)::HUGEINT AS profit_cents,
       round_even(1000000 * profit_cents / ticks, 0)::BIGINT AS margin_points
FROM (SELECT stock_code, description, sum(quantity)::BIGINT AS total_units, sum(ticks) AS ticks
      FROM sold GROUP BY stock_code, description)
JOIN cost_ratio USING (description)
