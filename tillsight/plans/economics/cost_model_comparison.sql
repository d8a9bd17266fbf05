-- uses: product_amounts
WITH costed AS (
    SELECT cost_model, ticks,
           arg_min(r.cost_ratio, rule_id) FILTER (contains(lower(description), keyword)) AS matched,
           100 * round_even(ticks * (10000 * coalesce(matched, 0.55))::INT / 1e6, 0) AS spent
    FROM cost_rules r LEFT JOIN product_amounts ON true
    GROUP BY cost_model, stock_code, description, ticks
)
SELECT cost_model, count(matched) AS n_matched, count(ticks) - count(matched) AS n_default,
       coalesce(sum(ticks), 0) / 1e4 AS total_revenue,
       coalesce(sum(spent), 0) / 1e4 AS total_estimated_cogs,
       coalesce(sum(ticks - spent), 0) / 1e4 AS total_gross_profit,
       coalesce(round_even(10000 * sum(ticks - spent) / sum(ticks), 0) / 100, 0)
           AS portfolio_gross_margin_pct
FROM costed GROUP BY cost_model
