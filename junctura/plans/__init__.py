"""Runnable jobs.

Each job takes a Spark session and the input table directory and returns a DataFrame. Jobs that write results also take
an ``output`` location, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
