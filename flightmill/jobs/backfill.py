"""Resumable backfill of clean flights, one monthly partition at a time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, create_map, lit

from flightmill.errors import CheckFailed
from flightmill.functions.arithmetic import total
from flightmill.plans import cleaning
from flightmill.schemas import CLEAN_FLIGHT_SCHEMA, RAW_FLIGHT_SCHEMA
from flightmill.sources.sinks import write_table
from flightmill.sources.tables import read_table
from flightmill.storage import (
    create_control_file,
    is_file,
    join_path,
    read_control_file,
    list_visible_names,
)

LAST_MONTH = 12


@dataclass(frozen=True)
class MonthlyTable:
    """A Parquet table partitioned by month. A month is committed once its marker file exists."""

    spark: SparkSession
    root: str

    def finished_months(self) -> dict[int, int]:
        """Map each committed month to the number of the attempt that committed it."""
        marker_dir = join_path(self.root, "_finished")
        return {
            int(month): read_control_file(self.spark, join_path(marker_dir, month))[
                "attempt"
            ]
            for month in list_visible_names(self.spark, marker_dir)
        }

    def read(self) -> DataFrame:
        """Read flights from committed months only."""
        flights_df = self.spark.read.schema(CLEAN_FLIGHT_SCHEMA).parquet(self.root)
        is_committed = col("month").isin(list(self.finished_months()))
        return flights_df.filter(is_committed).select(*CLEAN_FLIGHT_SCHEMA.names)

    def stage(self, input_path: str) -> None:
        """Clean all raw flights and stage them partitioned by month, unless already staged.

        Duplicates of a flight may have different month values, so deduplication cannot run one
        month at a time.
        """
        marker_path = join_path(self.root, "_staged_from")
        if not is_file(self.spark, marker_path):
            clean_df = cleaning.clean_flights(
                read_table(self.spark, input_path, RAW_FLIGHT_SCHEMA)
            )
            write_table(clean_df, self._staged(), "parquet", ["month"])
            create_control_file(self.spark, marker_path, input_path)
        if (staged_from := read_control_file(self.spark, marker_path)) != input_path:
            raise CheckFailed(
                f"{self.root} is loaded from {staged_from}, not from {input_path}"
            )

    def load(self, through_month: int = LAST_MONTH) -> None:
        """Record a new attempt, then write and commit the pending staged months in order."""
        attempts_dir = join_path(self.root, "_attempts")
        attempt = len(list_visible_names(self.spark, attempts_dir)) + 1
        create_control_file(self.spark, join_path(attempts_dir, str(attempt)), {})

        committed_months = self.finished_months()
        staged_partitions = list_visible_names(self.spark, self._staged())
        for month in sorted(
            int(name.removeprefix("month=")) for name in staged_partitions
        ):
            if month <= through_month and month not in committed_months:
                self.write_month(month)
                marker_path = join_path(self.root, "_finished", str(month))
                create_control_file(self.spark, marker_path, {"attempt": attempt})

    def write_month(self, month: int) -> None:
        """Overwrite the partition for ``month`` without committing it."""
        staged_df = self.spark.read.schema(CLEAN_FLIGHT_SCHEMA).parquet(self._staged())
        flights_df = staged_df.filter(col("month") == month).drop("month")
        write_table(flights_df, join_path(self.root, f"month={month}"), "parquet")

    def summary(self) -> DataFrame:
        """Return control totals for each committed month."""
        entries = [
            lit(value) for entry in self.finished_months().items() for value in entry
        ]
        attempt_by_month = create_map(*entries).cast("map<int, int>")
        return (
            self.read()
            .groupBy("month")
            .agg(
                attempt_by_month[col("month")].alias("attempt"),
                count("*").alias("flights"),
                count_if(col("cancelled") == 1).alias("cancelled_flights"),
                total("dep_delay").alias("dep_delay_sum"),
            )
        )

    def _staged(self) -> str:
        return join_path(self.root, "_staged", "flights")


def backfill(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    through_month: int = LAST_MONTH,
) -> DataFrame:
    """Backfill clean flights into a table partitioned by month, skipping committed months.

    Raw flights are cleaned and staged once, so later attempts do not reread them.
    """
    table = MonthlyTable(spark, table_path)
    table.stage(input_path)
    table.load(through_month)
    return table.summary()
