-- uses: stock_risk, cost_ratio
SELECT stock_code, description, on_hand_units, reorder_point_units, r.days_of_inventory_remaining,
       r.stockout_risk, recommended_reorder_qty,
       recommended_reorder_qty * avg_unit_price * estimated_cost_ratio AS estimated_order_cost
FROM stock_risk r
JOIN inventory_model USING (stock_code, description)
JOIN cost_ratio USING (description)
WHERE on_hand_units <= reorder_point_units
