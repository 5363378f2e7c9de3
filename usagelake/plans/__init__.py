"""Batch jobs that connect sources, models and tables.

Each job takes a SparkSession and the input data directory, and returns its result as a DataFrame.
Jobs that write tables also accept a ``lake``, which defaults to their own scratch lakehouse.
"""
