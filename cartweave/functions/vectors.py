"""Vector arithmetic on fixed-length array columns.

Expressions are unrolled element by element to stay within whole-stage codegen;
``aggregate`` and ``zip_with`` are interpreted. All results are in double precision.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two vectors, summed in index order."""
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(size))
    )


def squared_distance(left: str, right: str, size: int) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    return F.expr(
        " + ".join(f"pow(double({left}[{i}]) - {right}[{i}], 2)" for i in range(size))
    )


def add(left: str, right: str, size: int) -> Column:
    """Add two vectors element-wise."""
    return _array(f"double({left}[{i}]) + {right}[{i}]" for i in range(size))


def subtract(left: str, right: str, size: int) -> Column:
    """Subtract ``right`` from ``left`` element-wise."""
    return _array(f"double({left}[{i}]) - {right}[{i}]" for i in range(size))


def divide(vector_col: str, divisor: str, size: int) -> Column:
    """Divide a vector by a numeric column."""
    return _array(f"double({vector_col}[{i}]) / {divisor}" for i in range(size))


def vector_sum(vector_col: str, size: int, weight: str = "1") -> Column:
    """Aggregate a vector column into its weighted sum."""
    return _array(f"sum({weight} * double({vector_col}[{i}]))" for i in range(size))


def aggregate_elementwise(agg_func: str, vector_col: str, size: int) -> Column:
    """Apply a SQL aggregate function, such as ``avg`` or ``max``, element-wise across rows."""
    return _array(f"{agg_func}({vector_col}[{i}])" for i in range(size))


def vector_literal(values: Iterable[float]) -> Column:
    """Create a literal vector column."""
    return _array(f"{float(value)!r}D" for value in values)


def _array(components: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(components)})")
