"""Predefined queries. Each takes a SparkSession and a capture directory and returns a DataFrame.

Queries that persist data write under their `output_dir` argument, defaulting to a new directory
under `spark.checkpoint.dir`.
"""
