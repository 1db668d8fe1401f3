"""Operators that turn raw text, web captures and conversations into training data for language models.

Operators take DataFrames and column names. ``jobs`` applies each operator to the tables in a data directory.
Nothing else in the library depends on this subpackage.
"""
