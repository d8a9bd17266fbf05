-- uses: segment_summary
SELECT segment, n_customers, total_revenue, gain_cents / 100 AS estimated_revenue_impact,
       round_even(ticks * 3 / 20000, 0) / 100 AS estimated_profit_impact,
       0.75::DOUBLE AS confidence,
       round_even(least(gain_cents, 100000) / 20 + 2250 + 1700, 0) / 100 AS priority_score,
       'Slipping away: ' || segment AS title,
       'Send the ' || segment || ' segment a personal offer to come back.' AS recommended_action
FROM (SELECT *, (1e4 * total_revenue)::HUGEINT AS ticks, round_even(ticks / 2000, 0) AS gain_cents
      FROM segment_summary)
WHERE segment IN ('At Risk', 'Needs Attention', 'Hibernating') AND n_customers > 10 AND ticks > 0
