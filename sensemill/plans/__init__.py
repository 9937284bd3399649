"""Predefined jobs. Each takes a SparkSession and a study folder (a store or a dump) and returns a DataFrame.

Jobs only connect sources to operators. Those that write take an output path, which defaults to a new folder in the
shared scratch space. Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
