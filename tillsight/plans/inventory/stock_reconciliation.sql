-- uses: sold
WITH standing AS (
    SELECT count_id, stock_code, counted_at, on_hand_units FROM stock_counts
    WHERE stock_code IS NOT NULL AND counted_at IS NOT NULL AND on_hand_units IS NOT NULL
    QUALIFY count_id = max(count_id) OVER (PARTITION BY stock_code, counted_at)
), periods AS (
    SELECT *, lead(counted_at) OVER later AS next_counted_at,
           lead(on_hand_units) OVER later AS next_on_hand_units
    FROM standing WINDOW later AS (PARTITION BY stock_code ORDER BY counted_at)
), sales AS (
    SELECT p.*, invoice_ts, quantity,
           sum(quantity) OVER (PARTITION BY count_id ORDER BY invoice_ts) AS so_far
    FROM periods p LEFT JOIN sold s
      ON s.stock_code = p.stock_code AND invoice_ts > counted_at
     AND invoice_ts <= coalesce(next_counted_at, 'infinity')
)
SELECT count_id, stock_code, counted_at, on_hand_units, next_counted_at, next_on_hand_units,
       coalesce(sum(quantity), 0)::BIGINT AS sold_units,
       on_hand_units - sold_units AS expected_units,
       next_on_hand_units - expected_units AS unexplained_units,
       if(on_hand_units <= 0, counted_at, min(invoice_ts) FILTER (so_far >= on_hand_units))
           AS sold_out_at
FROM sales
GROUP BY count_id, stock_code, counted_at, on_hand_units, next_counted_at, next_on_hand_units
