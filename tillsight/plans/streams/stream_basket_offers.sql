-- uses: stream_clean_transactions, association_rules
SELECT invoice, consequents[1] AS stock_code, max(confidence) AS confidence, count(*) AS n_rules
FROM (SELECT invoice, list(stock_code) AS bought FROM stream_clean_transactions GROUP BY invoice)
JOIN association_rules
  ON list_has_all(bought, antecedents) AND NOT list_has_any(bought, consequents)
WHERE len(consequents) = 1 AND confidence >= 0.5
GROUP BY invoice, consequents
