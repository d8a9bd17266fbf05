-- uses: judged_lines
SELECT count(*) AS raw_rows,
       count(*) FILTER (reason = 'duplicate') AS removed_duplicates,
       count(*) FILTER (reason = 'cancelled') AS removed_cancelled,
       count(*) FILTER (reason = 'bad_quantity') AS removed_bad_quantity,
       count(*) FILTER (reason = 'bad_price') AS removed_bad_price,
       count(*) FILTER (reason = 'missing_description') AS removed_missing_description,
       count(*) FILTER (reason = 'missing_key') AS removed_missing_key,
       count(*) FILTER (reason IS NULL AND customer_id IS NULL) AS filled_customers,
       count(*) - count(reason) AS final_rows,
       count(reason) AS total_removed,
       coalesce(100 * final_rows / nullif(raw_rows, 0), 0) AS pct_retained
FROM judged_lines
