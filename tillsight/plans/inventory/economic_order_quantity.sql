-- uses: inventory_model
SELECT stock_code, description, avg_daily_units, avg_unit_price, recommended_reorder_qty
FROM inventory_model
