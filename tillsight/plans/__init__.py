"""Built-in jobs, grouped by domain. Each reads a data directory, applies operators and writes any outputs.

Every job is a function that takes ``(spark, data_dir, settings)`` and returns a DataFrame. Jobs that
can be expressed in SQL have a ``.sql`` file of the same name alongside; the tests compare the two.
"""
