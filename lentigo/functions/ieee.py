"""SQL expression builders for IEEE 754 arithmetic.

Null, NaN and infinity mean different things in a feature table and are imputed differently. Spark
raises or returns null on domain errors; these expressions return the IEEE result instead, whether
or not ANSI mode is enabled. Null inputs always produce null.
"""

import math

from lentigo.functions.sql import double

INFINITY = double(math.inf)
NAN = double(math.nan)


def divide(dividend: str, divisor: str) -> str:
    """Return SQL for division where x/0 is a signed infinity and 0/0 is NaN."""
    return f"IF(({divisor}) = 0, ({dividend}) * pow({divisor}, -1), ({dividend}) / ({divisor}))"


def ln(value: str) -> str:
    """Return SQL for the natural logarithm, which is negative infinity at 0 and NaN for negative values."""
    return f"CASE WHEN ({value}) = 0 THEN -{INFINITY} WHEN ({value}) < 0 THEN {NAN} ELSE ln({value}) END"


def cube_root(value: str) -> str:
    """Return SQL for ``value`` to the power 1/3. Unlike ``cbrt``, the result is NaN for a negative base."""
    return f"IF(({value}) < 0, {NAN}, pow({value}, {double(1 / 3)}))"


def atan2(y: str, x: str) -> str:
    """Return SQL for the angle of (x, y), respecting signed zeros, which Spark's built-in ``atan2`` ignores."""
    zero_y_angle = f"signum(pow({y}, -1)) * atan2(0, IF(({x}) = 0, pow({x}, -1), {x}))"
    return f"IF(({y}) = 0, {zero_y_angle}, atan2({y}, {x}))"


def is_finite(value: str) -> str:
    """Return a SQL predicate that is false for both infinities and for NaN, which Spark orders above infinity."""
    return f"(abs({value}) < {INFINITY})"


def is_infinite(value: str) -> str:
    """Return a SQL predicate that is true for positive and negative infinity."""
    return f"(abs({value}) = {INFINITY})"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces non-finite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def nan_as_null(value: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"nanvl({value}, NULL)"
