-- uses: calendar_features, lag_features
SELECT c.*, lag_1, lag_2, lag_3, lag_4
FROM calendar_features c JOIN lag_features USING (series_key, t)
