-- uses: stock_risk, product_amounts
SELECT stock_code, description, total_revenue, stockout_risk, avg_daily_units,
       days_of_inventory_remaining, gain_cents / 100 AS estimated_revenue_impact,
       round_even(ticks * margin_points / 1e7, 0) / 100 AS estimated_profit_impact,
       0.7::DOUBLE AS confidence,
       round_even(least(gain_cents, 100000) / 20 + 2100 + 1800, 0) / 100 AS priority_score,
       'Running out: ' || subject AS title,
       'Place a supplier order for ' || subject || ' now.' AS recommended_action
FROM (SELECT *, round_even(ticks / 1000, 0) AS gain_cents,
             stock_code || ' (' || description || ')' AS subject
      FROM stock_risk JOIN product_amounts USING (stock_code, description))
WHERE stockout_risk = 'HIGH' AND velocity_label IN ('fast_moving', 'moderate')
