"""Helpers for building small test tables. Row factories apply overrides to synthetic defaults."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmill.schemas import BIGINT, REPORT_OUTPUT_KEY, STRING, build_schema

Row = dict[str, Any]

DATASET_LINE_SCHEMA = build_schema(
    dataset=STRING, file_name=STRING, line_no=BIGINT, line=STRING
)
REPORT_LINE_SCHEMA = build_schema(
    **dict.fromkeys(REPORT_OUTPUT_KEY, STRING), line_no=BIGINT, line=STRING
)
RUN_FILE_SCHEMA = build_schema(run_id=STRING, file_name=STRING, content=STRING)


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Row]
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: StructType, rows: Iterable[Row]) -> str:
    """Write ``rows`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_files(root: Path, texts: Mapping[str, str]) -> str:
    """Write text files under ``root`` from a mapping of relative path to content."""
    for relative_path, text in texts.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_text(text, encoding="utf-8")
    return str(root)


def read_part_files(output_dir: Path | str) -> list[list[str]]:
    """Return the lines of each Spark part file in ``output_dir``."""
    parts = sorted(Path(output_dir).glob("part-*"))
    return [part.read_text(encoding="utf-8").splitlines() for part in parts]


def make_raw_flight(number: int | None = 1, **changes: Any) -> Row:
    return {
        "fl_date": date(2024, 3, 5),
        "op_unique_carrier": "T1",
        "op_carrier_fl_num": number,
        "origin": "AAA",
        "dest": "BBB",
        "crs_dep_time": 900,
        "crs_elapsed_time": 60,
        "distance": 300,
        "month": 3,
        "dep_delay": 5.0,
        "arr_delay": 3.0,
        "cancelled": 0,
        "diverted": 0,
        **changes,
    }


def update(
    update_id: int, offset_hours: int, number: int | None = 1, **changes: Any
) -> Row:
    """Build a flight update sent ``offset_hours`` hours after 2024-04-01 00:00."""
    sent_at = datetime(2024, 4, 1) + timedelta(hours=offset_hours)
    return {
        "update_id": update_id,
        "sent_at": sent_at,
        **make_raw_flight(number, **changes),
    }


def make_clean_flight(**changes: Any) -> Row:
    return {
        "month": 3,
        "op_unique_carrier": "T1",
        "origin": "AAA",
        "dest": "BBB",
        "dep_delay": 5.0,
        "arr_delay": 3.0,
        "cancelled": 0,
        **changes,
    }


def run(run_id: str, **changes: Any) -> Row:
    return {
        "run_id": run_id,
        "batch_id": "trial",
        "started_at": datetime(2025, 6, 1),
        "env": "local",
        "tool": "spark-sql",
        "job": "job_1",
        "dataset": "flights_1",
        "repetition": 1,
        "status": "ok",
        "return_code": 0,
        "wall_seconds": 10.0,
        "output_rows": 5,
        **changes,
    }


def make_numbered_lines(
    texts: Iterable[str], start: int = 1, step: int = 1, **keys: str
) -> list[Row]:
    """Build one row per line, with its line number and the given key columns."""
    return [
        {**keys, "line_no": start + step * index, "line": text}
        for index, text in enumerate(texts)
    ]


def _to_arrow_table(schema: StructType, rows: Iterable[Row]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
