-- uses: product_amounts
WITH last_changes AS (
    SELECT scenario_id, stock_code,
           1 + if(isfinite(volume_change_pct), volume_change_pct, 0) / 100 AS volume,
           1 + if(isfinite(price_change_pct), price_change_pct, 0) / 100 AS price,
           1 - if(isfinite(discount_pct), discount_pct, 0) / 100 AS kept
    FROM scenario_changes QUALIFY seq = max(seq) OVER (PARTITION BY scenario_id, stock_code)
), scenarios AS (
    SELECT scenario_id,
           (SELECT coalesce(sum(ticks), 0) / 1e4 FROM product_amounts) AS baseline_revenue,
           (SELECT coalesce(sum(cost_cents), 0) / 100 FROM product_amounts) AS baseline_cost,
           (SELECT coalesce(sum(profit_cents), 0) / 100 FROM product_amounts) AS baseline_profit,
           coalesce(sum(ticks / 1e4 * (volume * price * kept - 1)), 0) AS delta_revenue,
           coalesce(sum(cost_cents / 100 * (volume - 1)), 0) AS delta_cost
    FROM last_changes LEFT JOIN product_amounts USING (stock_code) GROUP BY scenario_id
)
SELECT scenario_id, baseline_revenue, baseline_cost, baseline_profit,
       if(baseline_revenue > 0, 100 * baseline_profit / baseline_revenue, 0) AS baseline_margin_pct,
       baseline_revenue + delta_revenue AS scenario_revenue,
       baseline_cost + delta_cost AS scenario_cost,
       scenario_revenue - scenario_cost AS scenario_profit,
       if(scenario_revenue > 1e-7, 100 * scenario_profit / scenario_revenue, 0)
           AS scenario_margin_pct,
       delta_revenue, delta_cost, scenario_profit - baseline_profit AS delta_profit,
       scenario_margin_pct - baseline_margin_pct AS delta_margin_pct, 0.7::DOUBLE AS confidence
FROM scenarios
