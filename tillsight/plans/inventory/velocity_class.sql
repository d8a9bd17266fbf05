-- uses: inventory_model
SELECT stock_code, description, avg_daily_units, velocity_label FROM inventory_model
