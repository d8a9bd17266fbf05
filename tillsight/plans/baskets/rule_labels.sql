-- uses: product_relationships
SELECT antecedents, consequents, antecedent_label, consequent_label FROM product_relationships
