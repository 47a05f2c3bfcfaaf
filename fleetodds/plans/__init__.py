"""Batch jobs and reports.

Functions taking ``(spark, data_dir)`` read the tables in that directory and return a DataFrame.
Those that write output also take an ``output_dir``, which defaults to a new subdirectory of the
shared scratch directory.
"""
