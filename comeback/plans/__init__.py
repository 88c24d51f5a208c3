"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Each ``x_sql`` module implements the jobs in module ``x`` as DuckDB reference queries over the raw
rows. The tests compare every job's output with its reference query.
"""
