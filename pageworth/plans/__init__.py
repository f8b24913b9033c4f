"""Batch jobs. Each takes a SparkSession and an input location, and returns a DataFrame.

Jobs that also export their results as files take an `output` directory and write to named
subdirectories of it. If omitted, they use a temporary directory that exists for the lifetime of
the application.
"""
