-- uses: product_amounts
WITH candidates AS (
    SELECT *, row_number() OVER (ORDER BY profit_cents DESC, stock_code, description) AS turn
    FROM product_amounts WHERE margin_points > 5000 AND ticks > 1000000
), gains AS (
    SELECT turn, 'volume' AS lever, stock_code AS subject, 20 * profit_cents AS gain
    FROM candidates WHERE turn <= 5
    UNION ALL
    SELECT 6, 'bundle', string_agg(stock_code, ' + ' ORDER BY turn), 15 * sum(profit_cents)
    FROM candidates WHERE turn <= 2 HAVING count(*) = 2
    UNION ALL
    SELECT 7, 'clearance', NULL, 5 * sum(cost_cents)
    FROM product_amounts WHERE margin_points < 3000 HAVING count(*) > 0
    UNION ALL
    SELECT 8, 'gap', NULL, 0 FROM product_amounts HAVING count(*) > 0
), levers AS (
    SELECT *, row_number() OVER (ORDER BY turn)::INT AS step,
           sum(gain) OVER (ORDER BY turn) AS total
    FROM gains
)
SELECT target_id, step, lever, subject,
       if(lever = 'gap', target_profit - total / 1e4, gain / 1e4) AS profit_impact,
       if(lever = 'gap', target_profit, total / 1e4) AS achieved_profit,
       lever = 'gap' AS is_gap_fill
FROM profit_targets JOIN levers ON (total - gain) / 1e4 < target_profit
WHERE isfinite(target_profit)
