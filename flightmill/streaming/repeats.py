"""Streaming deduplication that handles arbitrarily late duplicates and skewed keys."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each value of ``keys``, treating nulls as equal.

    Unlike an aggregation, streaming deduplication has no map-side combine, so all duplicates of a
    row would be shuffled to one task. To limit that skew, each Arrow batch is deduplicated before
    the shuffle. There is no watermark, so the state store retains every key.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = batch.select(keys).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            groups = pa.table(indexed_keys).group_by(keys, use_threads=False)
            yield batch.take(
                groups.aggregate([("_row", "min")])["_row_min"].combine_chunks()
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
