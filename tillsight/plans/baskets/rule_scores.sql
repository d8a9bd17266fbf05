-- uses: product_relationships
SELECT antecedents, consequents, combined_revenue, score FROM product_relationships
