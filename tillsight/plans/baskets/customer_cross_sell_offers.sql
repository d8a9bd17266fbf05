-- uses: association_rules
SELECT customer_id, consequents[1] AS stock_code, antecedents, confidence, lift,
       count(*) OVER (PARTITION BY customer_id, consequents) AS n_rules
FROM (SELECT customer_id, list(DISTINCT stock_code) AS bought FROM sold
      WHERE customer_id <> 'UNKNOWN' GROUP BY customer_id)
JOIN association_rules
  ON list_has_all(bought, antecedents) AND NOT list_has_any(bought, consequents)
WHERE len(consequents) = 1 AND confidence >= 0.5
QUALIFY row_number() OVER (PARTITION BY customer_id, consequents
                           ORDER BY confidence DESC, transaction_count DESC, antecedents) = 1
