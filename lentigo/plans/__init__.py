"""Batch jobs over a directory of lesion tables.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also accept ``output_dir``, which defaults to a new directory in the shared workspace.
"""
