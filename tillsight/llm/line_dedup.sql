WITH pages AS (
    SELECT source, text, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS n_pages
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
), lines AS (
    SELECT source, page, n_pages,
           unnest(list_distinct([trim(l, E' \t\r') FOR l IN string_split(text, E'\n')])) AS line
    FROM pages
), counted AS (
    SELECT *, count(*) OVER same >= 3 AND 200 * count(*) OVER same > n_pages AS repeated
    FROM lines WHERE line <> ''
    WINDOW same AS (PARTITION BY source, line)
), weighed AS (
    SELECT *, sum(if(repeated, -1, 4) * length(line)) OVER own >= 0
          AND sum(if(repeated AND length(line) >= 60, -1, 1) * length(line)) OVER own >= 0 AS original
    FROM counted WINDOW own AS (PARTITION BY page)
), boilerplate AS (
    SELECT source AS site, list(line) AS unwanted
    FROM (SELECT source, line FROM weighed WHERE repeated GROUP BY source, line
          HAVING count(*) FILTER (WHERE original) + bool_or(NOT original)::INT >= 3)
    GROUP BY source
), judged AS (
    SELECT doc_id, text, string_split(text, E'\n') AS whole,
           [l FOR l IN string_split(text, E'\n')
              IF NOT list_contains(coalesce(unwanted, []), trim(l, E' \t\r'))] AS kept
    FROM documents LEFT JOIN boilerplate ON source IS NOT DISTINCT FROM site
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(array_to_string(kept, E'\n'), '')) AS text,
       coalesce(len(whole), 0)::INT AS n_lines, coalesce(len(whole) - len(kept), 0)::INT AS n_dropped
FROM judged
