"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

These are the entry points a scheduler calls; they read the Parquet tables
(``rental_posts``, ``export_lines``, ``region_sites``, ``state_codes``) from the folder,
build the plan from the library's operators and return the result DataFrame.
"""
