-- uses: sold
SELECT description, coalesce(arg_min(share, turn), 0.55)::DOUBLE AS estimated_cost_ratio
FROM (SELECT DISTINCT description FROM sold)
-- The default keywords in match order, with cost as a share of revenue.
LEFT JOIN (VALUES
    (1, 'glass', 0.60), (2, 'metal', 0.58), (3, 'ceramic', 0.62), (4, 'paper', 0.40),
    (5, 'card', 0.35), (6, 'bag', 0.45), (7, 'tin', 0.52), (8, 'candle', 0.50),
    (9, 'light', 0.55), (10, 'frame', 0.58), (11, 'holder', 0.55), (12, 'set', 0.53),
    (13, 'jumbo', 0.60), (14, 'vintage', 0.48), (15, 'christmas', 0.50), (16, 'cake', 0.40),
    (17, 'clock', 0.60)
) keywords(turn, keyword, share) ON contains(lower(description), keyword)
GROUP BY description
