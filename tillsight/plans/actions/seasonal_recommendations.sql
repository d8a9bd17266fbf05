-- uses: peak_periods
SELECT q4_uplift_pct, busiest_month, round_even(gain / 1e5, 0) / 100 AS estimated_revenue_impact,
       round_even(4 * gain / 1e6, 0) / 100 AS estimated_profit_impact, 0.85::DOUBLE AS confidence,
       round_even(least(round_even(gain / 1e5, 0), 100000) / 20 + 2550 + 1800, 0) / 100
           AS priority_score,
       'Get ready for Q4' AS title,
       'Have stock, staff and campaigns in place before Q4 begins.' AS recommended_action
FROM (SELECT *, (SELECT round_even(sum(ticks) / 100, 0) FROM sold) * (100 * q4_uplift_pct)::INT
                    AS gain
      FROM peak_periods)
WHERE q4_uplift_pct > 15
