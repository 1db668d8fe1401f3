"""Column expressions for classifier outputs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log1p


def logistic(margin: Column) -> Column:
    """Convert a margin (positive-class logit minus negative-class logit) to the positive-class probability."""
    return 1.0 / (1.0 + exp(-margin))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflowing for large values."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def mean_of(columns: Iterable[str | Column]) -> Column:
    """Return the unweighted row-wise mean. Nulls propagate, so the result is never a partial average."""
    cols = [col(column) if isinstance(column, str) else column for column in columns]
    return reduce(operator.add, cols) / len(cols)
