"""Parse string columns into typed columns in bulk."""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, transform
from pyspark.sql.types import DataType, StructType

from flightmill.functions.parsing import parse_as


def with_parsed_columns(
    df: DataFrame,
    schema: StructType,
    get_raw_column: Callable[[str], Column],
    parse: Callable[[Column, DataType], Column] = parse_as,
) -> DataFrame:
    """Add the columns in ``schema``, parsing each from the string ``get_raw_column(name)``.

    Columns of the same type are parsed together as an array. With one parser per column, a wide
    schema generates a method too large for the JVM to JIT-compile, which runs several times slower.
    """
    names_by_type = defaultdict(list)
    for field in schema:
        names_by_type[field.dataType].append(field.name)

    def parse_columns(data_type: DataType) -> Column:
        raw_values = array(*map(get_raw_column, names_by_type[data_type]))
        return transform(raw_values, lambda value: parse(value, data_type))

    array_cols = {
        f"_{data_type.typeName()}_values": data_type for data_type in names_by_type
    }
    columns = {
        name: col(array_col)[index]
        for array_col, data_type in array_cols.items()
        for index, name in enumerate(names_by_type[data_type])
    }
    parsed_df = df.withColumns(
        {
            array_col: parse_columns(data_type)
            for array_col, data_type in array_cols.items()
        }
    )
    return parsed_df.withColumns(columns).drop(*array_cols)
