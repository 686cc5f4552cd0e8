"""Column expression helpers for operators built on native Spark array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return transform(F.array(value), lambda x: func(x))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array as ``data_type``."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using ``combine``.

    The stride doubles on each pass. Appending to an array instead would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)
