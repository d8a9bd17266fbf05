-- uses: bundle_recommendations, cross_sell_recommendations, replenishment_recommendations
-- uses: slow_stock_recommendations, retention_recommendations, seasonal_recommendations
-- uses: profit_recommendations
SELECT row_number() OVER (ORDER BY priority_score DESC, turn, rule_position, total_revenue DESC,
                          subject) AS position,
       type, subject, estimated_revenue_impact, estimated_profit_impact, confidence, priority_score
FROM (
    SELECT *, coalesce(antecedent_label || ' => ' || consequent_label,
                       stock_code || ' (' || description || ')', segment, 'Q4') AS subject
    FROM (
        SELECT 1 AS turn, 'PRODUCT_BUNDLE' AS type, * FROM bundle_recommendations
        UNION ALL BY NAME
        SELECT 2 AS turn, 'CROSS_SELL' AS type, * FROM cross_sell_recommendations
        UNION ALL BY NAME
        SELECT 3 AS turn, 'INVENTORY_REPLENISHMENT' AS type, * FROM replenishment_recommendations
        UNION ALL BY NAME
        SELECT 3 AS turn, 'SLOW_MOVING_STOCK' AS type, * FROM slow_stock_recommendations
        UNION ALL BY NAME
        SELECT 4 AS turn, 'CUSTOMER_RETENTION' AS type, * FROM retention_recommendations
        UNION ALL BY NAME
        SELECT 5 AS turn, 'SEASONAL_OPPORTUNITY' AS type, * FROM seasonal_recommendations
        UNION ALL BY NAME
        SELECT 6 AS turn, 'PROFIT_OPPORTUNITY' AS type, * FROM profit_recommendations
    )
)
