"""Weekly forecasts of total and per-product revenue, with all series processed in one job.

A series has one value per week with sales, so its length is bounded by the date range regardless
of the number of lines. Spark builds and splits the series, scores the models and selects the best
one; NumPy only solves the small least-squares problems, in batches of series.
"""
