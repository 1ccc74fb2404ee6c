"""Batch jobs. Each job takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write files accept ``output_dir``. If it is omitted, they use a new directory in shared storage and log
its path.
"""
