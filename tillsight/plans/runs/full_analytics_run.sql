-- uses: product_economics, daily_season_features, recommendation_order
SELECT 'clean_transactions' AS output, unnest(['parquet', 'csv']) AS format, count(*) AS n_rows,
       coalesce(sum(ticks), 0) / 1e4 AS revenue
FROM sold
UNION ALL
SELECT unnest(['product_intelligence', 'product_economics', 'inventory_model']), 'csv', count(*),
       coalesce(sum(total_revenue::DECIMAL(26, 4)), 0)
FROM product_economics
UNION ALL
SELECT 'rfm_segments', 'csv', count(*), coalesce(sum(monetary::DECIMAL(26, 4)), 0) FROM rfm_segments
UNION ALL
SELECT 'daily_season_features', 'csv', count(*), coalesce(sum(revenue::DECIMAL(26, 4)), 0)
FROM daily_season_features
UNION ALL SELECT 'product_relationships', 'csv', count(*), NULL FROM product_relationships
UNION ALL SELECT 'recommendation_feed', 'json', count(*), NULL FROM recommendation_order
UNION ALL SELECT unnest(['quality_report', 'business_profile']), 'json', 1, NULL
