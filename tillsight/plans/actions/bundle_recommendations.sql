-- uses: top_rules
SELECT position AS rule_position, antecedent_label, consequent_label, lift,
       r.confidence AS rule_confidence, transaction_count,
       gain_cents / 100 AS estimated_revenue_impact,
       round_even(cents * 5 * 45 / 1e4, 0) / 100 AS estimated_profit_impact,
       points / 1e4 AS confidence,
       round_even((5 * least(gain_cents, 100000) + 30 * points + 180000) / 100, 0) / 100
           AS priority_score,
       'Sell as a set: ' || subject AS title,
       'List ' || subject || ' as one item at a set price.' AS recommended_action
FROM (SELECT *, (100 * combined_revenue)::HUGEINT AS cents,
             round_even(cents * 5 / 100, 0) AS gain_cents,
             least(10000, (1e4 * confidence)::INT + 2000) AS points,
             antecedent_label || ' => ' || consequent_label AS subject
      FROM top_rules WHERE lift >= 2 AND confidence >= 0.3 AND transaction_count >= 30) r
