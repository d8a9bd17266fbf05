-- uses: product_amounts
SELECT stock_code, description, margin_points / 100 AS gross_margin_pct,
       ticks / 1e4 AS total_revenue, gain_cents / 100 AS estimated_revenue_impact,
       round_even(15 * ticks * margin_points / 1e8, 0) / 100 AS estimated_profit_impact,
       0.6::DOUBLE AS confidence,
       round_even(least(gain_cents, 100000) / 20 + 1800 + 1600, 0) / 100 AS priority_score,
       'Worth promoting: ' || subject AS title,
       'Give ' || subject || ' a better place in the shop and in campaigns.' AS recommended_action
FROM (SELECT *, round_even(15 * ticks / 1e4, 0) AS gain_cents,
             stock_code || ' (' || description || ')' AS subject
      FROM product_amounts)
WHERE margin_points > 6000 AND ticks > 5000000
