-- uses: product_relationships
SELECT position::INT AS position, antecedents, consequents, antecedent_label, consequent_label,
       round_even(round(support * 1e4, 8), 0) / 1e4 AS support,
       round_even(round(confidence * 1e4, 8), 0) / 1e4 AS confidence,
       round_even(round(lift * 1e4, 8), 0) / 1e4 AS lift,
       transaction_count,
       round_even((combined_revenue * 1e4)::HUGEINT / 100, 0) / 100 AS combined_revenue
FROM product_relationships WHERE position <= 30
