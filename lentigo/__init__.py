"""Spark jobs that prepare, sample, score and evaluate grouped, imbalanced lesion tables."""

__version__ = "0.1.0"
