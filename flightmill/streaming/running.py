"""Shared streaming utilities: the file source, trigger configuration and table sinks.

Each query checkpoints its offsets and state alongside its output. Writes are idempotent: a
micro-batch replayed after a restart yields the same aggregates, and the sinks replace stored values
instead of incrementing them, so nothing is double-counted.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from flightmill.session import (
    SHUFFLE_PARTITIONS_SETTING,
    enforced,
    get_fixed_core_count,
    is_local,
    get_shuffle_partitions,
    suggested,
)
from flightmill.sources.snapshots import SINGLE_PARTITION_EXPR, SnapshotTable
from flightmill.sources.tables import READ_OPTIONS, get_read_schema, parse_rows
from flightmill.storage import is_file, join_path

CHECKPOINT_FOLDER = "_checkpoint"
POLL_SECONDS = 1
BUCKETS_PER_DAY = 2

# Cap the bytes per micro-batch so that an interruption does not lose all progress on a backlog.
MAX_BATCH_SIZE = 1 << 40

# By default Spark ignores a file that is a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Use RocksDB for state keyed by flight, update or run, which outgrows the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming file source and the settings used to run its queries.

    Without a trigger ``interval``, such as ``"1 minute"``, a query processes the available files
    and stops. CSV columns must match the schema, in order. Each micro-batch creates a version of
    the output table, and the latest ``keep_versions`` are retained. A new query uses
    ``state_partitions`` state store partitions (one per core by default) and keeps that number
    when it resumes from its checkpoint.
    """

    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None
    keep_versions: int = 10
    state_partitions: int | None = None

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the files arriving at ``path`` as a streaming DataFrame."""
        reader = (
            spark.readStream.format(self.file_format)
            .schema(get_read_schema(self.file_format, schema))
            .options(
                **READ_OPTIONS.get(self.file_format, {}), maxFileAge=UNLIMITED_FILE_AGE
            )
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_SIZE)
        raw_df = reader.load(
            _to_single_file_glob(path) if is_file(spark, path) else path
        )
        return parse_rows(raw_df, self.file_format, schema)

    def table(self, spark: SparkSession, path: str) -> SnapshotTable:
        """Return the versioned table at ``path`` for use as a streaming sink."""
        return SnapshotTable(spark, path, self.keep_versions)

    def run(
        self, spark: SparkSession, *writers: DataStreamWriter, large_state: bool
    ) -> None:
        """Run the queries concurrently until all terminate; if one fails, stop the others."""
        settings = dict(ROCKSDB_STATE_STORE_CONF) if large_state else {}
        if is_local(spark):
            # Streaming does not coalesce small partitions, and each writes files in every micro-batch.
            settings[SHUFFLE_PARTITIONS_SETTING] = str(
                spark.sparkContext.defaultParallelism
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with suggested(spark, settings), ExitStack() as stack:
            queries = []
            num_partitions = self.state_partitions or _get_state_partition_count(spark)
            # A streaming query copies the session configuration when it starts.
            with enforced(spark, {SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
                    stack.callback(queries[-1].stop)
            while queries:
                queries = [
                    query
                    for query in queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends ``stream_df`` to a Parquet directory with exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return writer.option("checkpointLocation", join_path(path, CHECKPOINT_FOLDER))


def build_upsert_writer(
    aggregates_df: DataFrame,
    table: SnapshotTable,
    keys: Sequence[str],
    partition_expr: str = SINGLE_PARTITION_EXPR,
) -> DataStreamWriter:
    """Build a writer that upserts the changed aggregate rows into ``table`` after each micro-batch."""
    table.create_if_absent(aggregates_df.schema, partition_expr)
    return _build_table_writer(
        table, aggregates_df, "update", lambda batch_df: table.merge(batch_df, keys)
    )


def build_overwrite_writer(
    aggregates_df: DataFrame,
    table: SnapshotTable,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Build a writer that finalizes a small aggregation and overwrites ``table`` each micro-batch."""
    table.create_if_absent(
        finalize(table.spark.createDataFrame([], aggregates_df.schema)).schema
    )
    return _build_table_writer(
        table,
        aggregates_df,
        "complete",
        lambda batch_df: table.overwrite(finalize(batch_df)),
    )


def _build_table_writer(
    table: SnapshotTable,
    stream_df: DataFrame,
    output_mode: str,
    write_fn: Callable[[DataFrame], None],
) -> DataStreamWriter:
    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Use the session's shuffle partition count. With the lower state partition count, shuffle
        # partitions would have to be split, fragmenting the table partitions they contain.
        with enforced(
            batch_df.sparkSession,
            {SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(table.spark))},
        ):
            write_fn(batch_df)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return writer.option("checkpointLocation", join_path(table.root, CHECKPOINT_FOLDER))


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at its core count if known.

    Spark never coalesces state partitions. Each has a state store that holds threads and memory for
    the lifetime of the query and writes files in every micro-batch, regardless of its row count.
    """
    num_partitions = get_shuffle_partitions(spark)
    return min(num_partitions, get_fixed_core_count(spark) or num_partitions)


def _to_single_file_glob(file_path: str) -> str:
    """Return a glob matching only ``file_path``, since streaming sources reject plain file paths."""
    return f"{file_path[:-1]}[{file_path[-1]}]"
