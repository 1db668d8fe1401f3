"""Readers and writers for input tables, incoming CSV files, image directories and job outputs."""
