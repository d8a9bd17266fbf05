-- uses: product_trend, product_momentum
SELECT stock_code, monthly_revenue_trend, last_3m_revenue, prev_3m_revenue,
       CASE WHEN last_3m_revenue = 0 AND prev_3m_revenue > 0 THEN 'dormant'
            WHEN last_3m_revenue > 0 AND prev_3m_revenue = 0 THEN 'new'
            WHEN round(monthly_revenue_trend, 12) > 0.05 THEN 'growing'
            WHEN round(monthly_revenue_trend, 12) < -0.05 THEN 'declining'
            ELSE 'steady' END AS lifecycle_stage
FROM product_trend JOIN product_momentum USING (stock_code)
