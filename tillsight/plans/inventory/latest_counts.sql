SELECT stock_code, counted_at, on_hand_units FROM stock_counts
WHERE stock_code IS NOT NULL AND counted_at IS NOT NULL AND on_hand_units IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY counted_at DESC, count_id DESC) = 1
