-- uses: stock_risk
SELECT stock_code, description, total_revenue, velocity_label, days_of_inventory_remaining,
       gain_cents / 100 AS estimated_revenue_impact, 0::DOUBLE AS estimated_profit_impact,
       0.8::DOUBLE AS confidence,
       round_even(least(gain_cents, 100000) / 20 + 2400 + 1600, 0) / 100 AS priority_score,
       'Piling up: ' || subject AS title,
       'Mark ' || subject || ' down to cost and stop reordering it.' AS recommended_action
FROM (SELECT *, round_even((1e4 * total_revenue)::HUGEINT / 2000, 0) AS gain_cents,
             stock_code || ' (' || description || ')' AS subject
      FROM stock_risk)
WHERE velocity_label = 'slow_moving' AND days_of_inventory_remaining > 90
