-- uses: rfm_segments, cost_ratio
SELECT segment,
       row_number() OVER (PARTITION BY segment
                          ORDER BY sum(profit) DESC, stock_code, description)::INT AS position,
       stock_code, description, sum(ticks) / 1e4 AS revenue, sum(profit) / 1e6 AS gross_profit,
       count(DISTINCT customer_id) AS n_customers,
       100 * sum(profit) / sum(sum(profit)) OVER (PARTITION BY segment) AS profit_share_pct
FROM (
    SELECT *, ticks * (100 - (100 * estimated_cost_ratio)::INT) AS profit
    FROM sold JOIN rfm_segments USING (customer_id) JOIN cost_ratio USING (description)
)
GROUP BY segment, stock_code, description
QUALIFY position <= 10
