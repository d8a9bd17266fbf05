-- uses: product_intelligence
SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY units, rank) AS position,
       stock_code, description, total_units, total_revenue
FROM (
    SELECT 'top_revenue' AS bucket, 0 AS units, * FROM product_intelligence
    UNION ALL SELECT 'fast_moving', -total_units, * FROM product_intelligence
    UNION ALL SELECT 'slow_moving', total_units, * FROM product_intelligence
    UNION ALL SELECT lifecycle_stage, 0, * FROM product_intelligence
)
WHERE bucket <> 'steady'
QUALIFY position <= 20 OR bucket = lifecycle_stage
