"""Structured Streaming jobs that incrementally update the batch jobs' results as files arrive.

Each job processes all available files and returns the table it maintains. When rerun with the same
``output_dir``, it resumes where it left off, without losing or duplicating rows.
"""
