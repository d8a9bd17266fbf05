-- uses: velocity_class, latest_counts
SELECT stock_code, description, total_revenue, avg_daily_units, velocity_label, on_hand_units,
       coalesce(100 * on_hand_units / (100 * avg_daily_units)::BIGINT, 30)
           AS days_of_inventory_remaining,
       CASE WHEN days_of_inventory_remaining <= 14 THEN 'HIGH'
            WHEN days_of_inventory_remaining <= 21 THEN 'MEDIUM' ELSE 'LOW' END AS stockout_risk,
       CASE WHEN days_of_inventory_remaining > 90 THEN 'HIGH'
            WHEN days_of_inventory_remaining > 60 THEN 'MEDIUM' ELSE 'LOW' END AS overstock_risk
FROM daily_demand
JOIN velocity_class USING (stock_code, description, avg_daily_units)
LEFT JOIN latest_counts USING (stock_code)
