"""Add columns computed from each row's text by an Arrow UDF, in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from flightmill.llm import arrays
from flightmill.session import set_if_unset

SLICE_BYTES = 2 << 20

# Each batch sent to Python has several copies in off-heap memory; Spark's default is 64 MiB.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}

SliceFunction = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array | list]]


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def slice_batch(values: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices of about ``SLICE_BYTES``, keeping each value intact."""
    starts = arrays.lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    for start, stop in pairwise(arrays.run_offsets(starts // SLICE_BYTES).tolist()):
        yield values[start:stop]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    init_task: Callable[[], SliceFunction],
    schema: pa.Schema,
) -> DataFrame:
    """Add or replace the columns in ``schema``. Only ``input_col`` is sent to Python.

    Each task calls ``init_task`` once and applies the returned function to its input values, which
    must not be null. Sets ``SMALL_BATCH_CONF`` unless the session already has a batch size limit.
    """
    set_if_unset(df.sparkSession, SMALL_BATCH_CONF)

    @arrow_udf(from_arrow_schema(schema))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A reused worker's memory pools still hold the memory freed by earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        compute = init_task()
        for batch in batches:
            for batch_slice in slice_batch(batch):
                yield pa.RecordBatch.from_pydict(
                    compute(batch_slice), schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its output.
    result = compute_columns.asNondeterministic()(input_col)
    temp_col = "_" * (1 + max(map(len, df.columns)))
    fields = {name: col(temp_col)[name] for name in schema.names}
    return df.withColumn(temp_col, result).withColumns(fields).drop(temp_col)
