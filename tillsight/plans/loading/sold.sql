-- uses: clean_transactions
SELECT * EXCLUDE (revenue), (revenue * 10000)::HUGEINT AS ticks FROM clean_transactions
