-- uses: stock_risk
SELECT watchlist,
       row_number() OVER (PARTITION BY watchlist
                          ORDER BY total_revenue DESC, stock_code, description)::INT AS position,
       stock_code, description, total_revenue, avg_daily_units, on_hand_units,
       days_of_inventory_remaining
FROM (
    SELECT 'stockout' AS watchlist, * FROM stock_risk WHERE stockout_risk = 'HIGH'
    UNION ALL SELECT 'overstock', * FROM stock_risk WHERE overstock_risk = 'HIGH'
    UNION ALL SELECT 'fast_movers', * FROM stock_risk WHERE velocity_label = 'fast_moving'
    UNION ALL SELECT 'slow_movers', * FROM stock_risk WHERE velocity_label = 'slow_moving'
)
QUALIFY position <= 10
