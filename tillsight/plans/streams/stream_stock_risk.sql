-- uses: stock_risk
SELECT stock_code, description, counted_at, r.on_hand_units, avg_daily_units,
       days_of_inventory_remaining, stockout_risk, overstock_risk
FROM stock_risk r JOIN latest_counts USING (stock_code)
