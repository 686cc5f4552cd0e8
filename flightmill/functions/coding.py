"""Column expressions for label mapping and hashing."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when, xxhash64


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, treating null conditions as false."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def decode(code: Column, labels: Mapping[str, str | int]) -> Column:
    """Map ``code`` to its label, or null if it is unmapped."""
    return coalesce(*(when(code == key, label) for key, label in labels.items()))


def null_safe_hash(columns: Iterable[Column]) -> Column:
    """Return a 64-bit hash of ``columns`` that, unlike ``xxhash64``, reflects null positions."""
    return xxhash64(*(expr for column in columns for expr in (column.isNull(), column)))
