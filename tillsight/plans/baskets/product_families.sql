-- uses: long_tail_pair_rules
WITH RECURSIVE links AS (
    SELECT antecedent AS code, consequent AS other FROM long_tail_pair_rules
    UNION SELECT consequent, antecedent FROM long_tail_pair_rules
), reach AS (
    SELECT code, code AS origin FROM links GROUP BY code HAVING code < min(other)
    UNION SELECT other, origin FROM reach JOIN links USING (code)
)
SELECT code AS stock_code, family, count(*) OVER (PARTITION BY family) AS family_size, n_links,
       sum(ticks) OVER (PARTITION BY family) / 1e4 AS family_revenue
FROM (SELECT code, min(origin) AS family FROM reach GROUP BY code)
JOIN (SELECT code, count(*) AS n_links FROM links GROUP BY code) USING (code)
JOIN (SELECT stock_code AS code, sum(ticks) AS ticks FROM sold GROUP BY stock_code) USING (code)
