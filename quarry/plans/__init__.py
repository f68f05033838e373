"""Runnable jobs: each reads its input tables from a folder of Parquet tables
(``<root>/<name>.parquet``), runs the operators and returns the result DataFrame.
Jobs whose purpose includes writing a table write it below ``spark.checkpoint.dir``."""
