-- uses: frequent_itemsets
SELECT a.items AS antecedents, c.items AS consequents, a.transaction_count AS antecedent_count,
       c.transaction_count AS consequent_count, s.transaction_count, s.support,
       s.transaction_count / a.transaction_count AS confidence,
       s.transaction_count * n_baskets / (a.transaction_count * c.transaction_count) AS lift
FROM (SELECT *, (SELECT count(*) FROM baskets) AS n_baskets FROM frequent_itemsets) s
JOIN frequent_itemsets a ON a.n_items < s.n_items AND list_has_all(s.items, a.items)
JOIN frequent_itemsets c ON c.items = [x FOR x IN s.items IF NOT list_contains(a.items, x)]
WHERE s.transaction_count >= 20 AND confidence >= 0.2 AND lift >= 1.5
