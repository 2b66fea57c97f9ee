"""Batch jobs: each takes a SparkSession and a data directory, applies operators to tables and returns a DataFrame.

Jobs that write output take ``out_dir``. Each module has a companion ``_sql`` module with a reference implementation
in DuckDB SQL, written for clarity rather than scale; the tests compare job results against it.
"""
