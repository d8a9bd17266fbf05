-- uses: full_analytics_run
SELECT * FROM full_analytics_run WHERE format = 'json'
