-- uses: inventory_model
SELECT stock_code, description, avg_daily_units,
       modelled_stock_units, safety_stock_units, reorder_point_units
FROM inventory_model
