"""Versioned Parquet tables with atomic snapshot commits.

Data is written to a new folder, then committed by creating a small version file that lists the
table's current folders. An interrupted write therefore leaves the previous version readable and
can be retried. Assumes a single writer at a time.
"""

import logging
import math
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from flightmill.operators.execution import collect_distinct_values, materialize
from flightmill.operators.joins import broadcast_if_small, null_safe_join
from flightmill.session import enforced, suggested
from flightmill.storage import (
    create_control_file,
    delete_owned_folder,
    is_file,
    join_path,
    read_control_file,
    list_visible_names,
)

log = logging.getLogger(__name__)

PARTITION_COLUMN = "table_part"
SINGLE_PARTITION_EXPR = "0"
ALL_ROWS_PREDICATE = "true"

# Spark skips these names, so reading the root directly fails instead of mixing versions.
DATA_DIR = "_data"
VERSIONS_FOLDER = "_versions"

# Partitions are rewritten in full, so this bounds the write amplification of a single-row change.
TARGET_ROWS_PER_PARTITION = 5_000_000

# The rebalance hint requires adaptive query execution, which Spark disables in stateful streams.
REBALANCE_CONF = {"spark.sql.adaptive.enabled": "true"}

# Each partition needs a file regardless of its size, so spread even tiny ones across all cores.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def compute_bucket_count(rows: DataFrame, period: str) -> int:
    """Return the bucket count needed for the largest group of the SQL expression ``period``."""
    max_row_count = rows.groupBy(expr(period)).count().agg(F.max("count")).first()[0]
    return math.ceil((max_row_count or 1) / TARGET_ROWS_PER_PARTITION)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: the folder of each partition, plus commit metadata in ``notes``.

    ``part`` is a SQL expression that maps a row's key to an integer partition ID, e.g. by day and
    bucket. Rows that fail the ``live`` predicate are tombstones, retained only for later merges.
    All versions after ``last_overwrite`` are merges.
    """

    version: int
    last_overwrite: int
    schema: dict[str, Any]
    part: str
    folders: dict[str, str]
    notes: dict[str, Any]
    live: str = ALL_ROWS_PREDICATE


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table stored under ``root``.

    With ``keep_versions``, folders written by this instance expire once that many newer versions
    no longer reference them. Use :meth:`unused_folders` to find those left by earlier runs.
    """

    spark: SparkSession
    root: str
    keep_versions: int | None = None
    # Maps each folder written by this instance to the last version that references it.
    _own_folders: dict[str, int] = field(default_factory=dict, init=False)

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been committed.

        Uses binary search instead of a listing, because a stream adds a version per micro-batch.
        """

        def is_missing(version: int) -> bool:
            return not is_file(self.spark, self._version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot metadata for ``version``, defaulting to the latest."""
        version = self.version() if version is None else version
        if not version:
            raise FileNotFoundError(f"no table has been stored in {self.root}")
        return Snapshot(**read_control_file(self.spark, self._version_file(version)))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current or an earlier version, including tombstones."""
        snapshot = self.snapshot(version)
        return self._read_folders(snapshot, snapshot.folders.values())

    def visible(self) -> DataFrame:
        """Read the current version, excluding tombstones and internal ``_*`` columns."""
        snapshot = self.snapshot()
        rows = self.read(snapshot.version).filter(snapshot.live)
        return rows.drop(*(name for name in rows.columns if name.startswith("_")))

    def read_parts(
        self, partition_ids: Collection[int], version: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but scan only the given partitions."""
        snapshot = self.snapshot(version)
        names = {
            f"{PARTITION_COLUMN}={value}" for value in partition_ids
        } & snapshot.folders.keys()
        return self._read_folders(snapshot, [snapshot.folders[name] for name in names])

    def parts_of(self, keys_df: DataFrame) -> list[int]:
        """Return the distinct partition IDs of the keys in ``keys_df``."""
        return collect_distinct_values(keys_df, expr(self.snapshot().part))

    def create_if_absent(
        self, schema: StructType, part: str = SINGLE_PARTITION_EXPR
    ) -> None:
        """Create an empty table if none exists."""
        if not self.version():
            self._commit(Snapshot(1, 1, schema.jsonValue(), part, folders={}, notes={}))

    def overwrite(
        self,
        rows: DataFrame,
        part: str = SINGLE_PARTITION_EXPR,
        live: str = ALL_ROWS_PREDICATE,
        **notes: Any,
    ) -> None:
        """Commit a new version containing only ``rows``, partitioned by the expression ``part``."""
        version = self.version() + 1
        schema = rows.schema.jsonValue()
        folders = self._write_parts(rows, part)
        self._commit(Snapshot(version, version, schema, part, folders, notes, live))

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Upsert ``rows`` by ``keys``, and delete existing rows whose keys are in ``removed``.

        Only the affected partitions are rewritten. No version is committed if there are no changes
        and no ``notes`` to record.
        """
        base = self.snapshot()
        if not base.folders and removed is None:
            # The table is empty, so the input is read only once and need not be materialized.
            folders = self._write_parts(rows, base.part)
            if folders or notes:
                self._commit(
                    replace(
                        base, version=base.version + 1, folders=folders, notes=notes
                    )
                )
            return

        rows = materialize(rows)
        changed_keys_df = rows.select(*keys)
        if removed is not None:
            changed_keys_df = changed_keys_df.unionByName(removed.select(*keys))
        affected_partitions = {
            f"{PARTITION_COLUMN}={value}" for value in self.parts_of(changed_keys_df)
        }
        if not affected_partitions and not notes:
            return

        folders = dict(base.folders)
        if stale_folders := [
            folders.pop(name) for name in affected_partitions & folders.keys()
        ]:
            existing_df = self._read_folders(base, stale_folders)
            rows = null_safe_join(
                existing_df, broadcast_if_small(changed_keys_df), keys, "left_anti"
            ).unionByName(rows)
        folders |= self._write_parts(rows, base.part)
        self._commit(
            replace(base, version=base.version + 1, folders=folders, notes=notes)
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data folders that no retained version references. Do not call during a write."""
        latest = self.version()
        retained_versions = range(
            max(latest - max(keep_versions, 1), 0) + 1, latest + 1
        )
        referenced = {
            folder
            for version in retained_versions
            for folder in self.snapshot(version).folders.values()
        }
        all_folders = (
            join_path(DATA_DIR, write_id, partition)
            for write_id in self._names_in(DATA_DIR)
            for partition in self._names_in(DATA_DIR, write_id)
        )
        return [
            join_path(self.root, folder)
            for folder in all_folders
            if folder not in referenced
        ]

    def _names_in(self, *folder: str) -> list[str]:
        return list_visible_names(self.spark, join_path(self.root, *folder))

    def _version_file(self, version: int) -> str:
        return join_path(self.root, VERSIONS_FOLDER, str(version))

    def _read_folders(self, snapshot: Snapshot, folders: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(snapshot.schema))
        # Cap the listing parallelism; by default Spark starts one task per folder.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with suggested(self.spark, {LISTING_PARALLELISM_KEY: parallelism}):
            return reader.parquet(*(join_path(self.root, folder) for folder in folders))

    def _write_parts(self, rows: DataFrame, part: str) -> dict[str, str]:
        folder = join_path(DATA_DIR, uuid.uuid4().hex)
        # A streaming micro-batch uses a clone of the table's session, with its own config.
        session = rows.sparkSession
        with enforced(session, REBALANCE_CONF), suggested(session, PARALLEL_WRITE_CONF):
            # Cluster by partition to write one file for each, unless it is large enough to split.
            clustered_df = rows.withColumn(PARTITION_COLUMN, expr(part)).hint(
                "rebalance", PARTITION_COLUMN
            )
            clustered_df.write.partitionBy(PARTITION_COLUMN).parquet(
                join_path(self.root, folder)
            )
        written_folders = {
            name: join_path(folder, name) for name in self._names_in(folder)
        }
        if self.keep_versions:
            self._own_folders.update(dict.fromkeys(written_folders.values(), 0))
        return written_folders

    def _commit(self, snapshot: Snapshot) -> None:
        create_control_file(
            self.spark, self._version_file(snapshot.version), asdict(snapshot)
        )
        log.info("%s is now at version %d", self.root, snapshot.version)
        current_folders = set(snapshot.folders.values())
        for folder, last_used_version in list(self._own_folders.items()):
            if folder in current_folders:
                self._own_folders[folder] = snapshot.version
            elif last_used_version <= snapshot.version - self.keep_versions:
                delete_owned_folder(self.spark, join_path(self.root, folder))
                del self._own_folders[folder]
