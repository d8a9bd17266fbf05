-- uses: top_rules
SELECT position AS rule_position, antecedent_label, consequent_label,
       confidence AS rule_confidence, transaction_count,
       gain_cents / 100 AS estimated_revenue_impact,
       round_even(cents * 10 * 45 / 1e4, 0) / 100 AS estimated_profit_impact,
       confidence,
       round_even((5 * least(gain_cents, 100000) + 30 * (1e4 * confidence)::INT + 160000) / 100, 0)
           / 100 AS priority_score,
       'Suggest at checkout: ' || subject AS title,
       'Add a checkout prompt for ' || subject || '.' AS recommended_action
FROM (SELECT *, (100 * combined_revenue)::HUGEINT AS cents,
             round_even(cents / 10, 0) AS gain_cents,
             antecedent_label || ' => ' || consequent_label AS subject
      FROM top_rules WHERE confidence >= 0.5 AND transaction_count >= 20)
