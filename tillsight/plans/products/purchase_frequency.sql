-- uses: product_intelligence
SELECT stock_code, description, n_active_months, purchase_frequency_score FROM product_intelligence
