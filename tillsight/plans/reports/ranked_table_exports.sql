-- uses: rfm_segments, inventory_model
SELECT 'rfm_segments' AS output, row_number() OVER (ORDER BY monetary DESC, customer_id) AS position,
       customer_id AS subject, NULL::VARCHAR AS description, monetary AS revenue, segment AS label
FROM rfm_segments
UNION ALL
SELECT 'inventory_model', row_number() OVER (ORDER BY total_revenue DESC, stock_code, description),
       stock_code, description, total_revenue, velocity_label
FROM inventory_model
