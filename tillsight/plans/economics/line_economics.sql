-- uses: cost_ratio
SELECT invoice, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
       ticks / 1e4 AS revenue, estimated_cost_ratio,
       ticks * (100 * estimated_cost_ratio)::INT / 1e6 AS estimated_cogs,
       ticks * (100 - (100 * estimated_cost_ratio)::INT) / 1e6 AS gross_profit,
       true AS is_synthetic_cogs
FROM sold JOIN cost_ratio USING (description)
