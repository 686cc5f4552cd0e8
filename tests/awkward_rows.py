"""Edge-case rows for every rule. All data, including the malformed text, is synthetic."""

import json
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from flightmill.schemas import CLEAN_FLIGHT_SCHEMA, NARROW_CLEAN_FLIGHT_SCHEMA
from tests.rows import (
    Row,
    make_clean_flight,
    make_numbered_lines,
    make_raw_flight,
    run,
    update,
)

HEADER = ",".join(CLEAN_FLIGHT_SCHEMA.names)
FLIGHT_LINE = "3,T1,AAA,BBB,5.0,3.0,0,,"
HIVE_RUN = "20250601-000000-local-hive-job_1-flights_1-r7"
SPARK_RUN = "20250601-000000-local-spark-sql-job_1-flights_1-r7"

RAW_FLIGHTS = [
    make_raw_flight(1, diverted=1, month=13),
    make_raw_flight(2, diverted=None),
    make_raw_flight(3, origin=" jfk ", op_unique_carrier=" t1"),
    *(
        make_raw_flight(4, dest=code)
        for code in ("JF1", "AB", "ABCD", "ÄB", "AB\t", "", "A[B", "@AB")
    ),
    make_raw_flight(5, cancelled=2),
    make_raw_flight(5, cancelled=2, cancellation_code="A"),
    make_raw_flight(5, cancellation_code=" "),
    make_raw_flight(6, arr_delay=30.0, nas_delay=31.0),
    make_raw_flight(7, arr_delay=30.0, nas_delay=31.5),
    make_raw_flight(8, cancelled=1, cancellation_code="e", dep_delay=20.0),
    make_raw_flight(
        9, cancelled=1, cancellation_code=" b", arr_delay=None, carrier_delay=10.0
    ),
    make_raw_flight(10, arr_delay=40.0, weather_delay=20.0, nas_delay=20.0),
    make_raw_flight(11, month=9),
    make_raw_flight(11, month=4, dep_delay=2000.0, arr_delay=1440.0),
    make_raw_flight(12, cancelled=1, cancellation_code="A", dep_delay=None),
    make_raw_flight(12, carrier_delay=-0.0),
    make_raw_flight(12, carrier_delay=0.0),
    *(
        make_raw_flight(13, op_unique_carrier=code)
        for code in ("", 'x,"y"', "\\", "#1", "\t", None)
    ),
    *(
        make_raw_flight(None, fl_date=None, crs_dep_time=None, dep_delay=delay)
        for delay in (1.0, 1.0, -2.5)
    ),
    make_raw_flight(2**62 + 1),
    make_raw_flight(2**62 + 2),
    make_raw_flight(14, carrier_delay=-5.0),
    *(
        make_raw_flight(
            15,
            origin=origin,
            dest=dest,
            crs_dep_time=dep_time,
            arr_delay=20.0,
            late_aircraft_delay=20.0,
        )
        for origin, dest, dep_time in [
            ("AAA", "BBB", 600),
            ("BBB", "CCC", 800),
            ("CCC", "AAA", 800),
        ]
    ),
    {},
]

FLIGHT_UPDATES = [
    update(-1, 5, 2, dep_delay=70.0, month=8),
    update(-1, 5, 2, dep_delay=70.0, month=8),
    update(-2, 5, 2, dep_delay=30.0, origin=" aaa"),
    update(-3, 1, 6),
    update(-4, 24, 6, diverted=1),
    update(-5, 2, 3, origin="JFK", month=0),
    update(
        -6,
        2,
        None,
        fl_date=None,
        crs_dep_time=None,
        cancelled=1,
        cancellation_code=" d ",
    ),
    update(-7, 2, 99, origin="NEW"),
    update(-8, 2, 7, arr_delay=30.0),
    {"update_id": -9, "sent_at": datetime(2024, 3, 10, 2, 30, 0, 123456)},
]

CLEAN_FLIGHTS = [
    *(
        make_clean_flight(dep_delay=delay)
        for delay in (-5.0, 14.9, 15.0, 60.0, 60.1, None)
    ),
    *(make_clean_flight(month=month, arr_delay=None) for month in (10, 2, 2, 1)),
    *(
        make_clean_flight(origin="TIE", delay_code=code)
        for code in ("d", "C", "B", "é", "A|B")
    ),
    *(
        make_clean_flight(origin="NIL", delay_code=code)
        for code in ("", " ", "None", " None ")
    ),
    *(make_clean_flight(origin="HLF", arr_delay=delay) for delay in (-0.1, -0.25)),
    make_clean_flight(origin="TWO", cancellation_code=" X ", delay_code="X"),
    make_clean_flight(origin="TWO", delay_code="N/D"),
    make_clean_flight(origin="OFF", cancelled=1, dep_delay=None, arr_delay=None),
    *(
        make_clean_flight(op_unique_carrier=code, origin=' a,"b" ')
        for code in (None, "", " ")
    ),
    make_clean_flight(origin="", dest="", arr_delay=-0.0),
]


def _make_dataset_lines(
    dataset: str, file_name: str, *lines: str, start: int = 1
) -> list[Row]:
    return make_numbered_lines(lines, start, 2, dataset=dataset, file_name=file_name)


NUMERIC_EDGE_CASES = (
    " 7 ",
    "7.",
    ".5",
    "+7",
    "7e0",
    "1.5",
    "1d",
    "0x10",
    "NaN",
    "\t7",
    "٣",
    "3000000000",
)

DATASET_LINES = [
    *_make_dataset_lines(
        "flights_x3", "a.csv", HEADER, FLIGHT_LINE, "", HEADER, " ", start=4
    ),
    *_make_dataset_lines("", "", HEADER, FLIGHT_LINE),
    *_make_dataset_lines("flights_x0", "a.csv", HEADER),
    *_make_dataset_lines("flights_020", "a.csv", HEADER, FLIGHT_LINE),
    *_make_dataset_lines(
        "flights_99-8c",
        "a.csv",
        ",".join(NARROW_CLEAN_FLIGHT_SCHEMA.names),
        "3,T1,AAA,5.0,3.0,1.0,,",
    ),
    *_make_dataset_lines(
        "a b+c%20/é=",
        "x y+%.csv",
        "origin,month,origin, dest",
        '"A,77,B",C',
        "A",
        ",-1",
    ),
    *_make_dataset_lines(
        "_hidden",
        ".a",
        "month,big,huge,none",
        "1,3000000000,99999999999999999999,,extra",
    ),
    *_make_dataset_lines(
        "numbers",
        "a.csv",
        HEADER,
        *(f"{n},T1,AAA,BBB,{n},{n},{n},None, X" for n in NUMERIC_EDGE_CASES),
    ),
    *_make_dataset_lines(
        "quotes", "a.csv", HEADER, '3,"T1",#A\\,BBB,,,,', '3,""," ",BBB', "70,#,, ,,,2"
    ),
    *_make_dataset_lines("flights_cleaned-8c-8c", "a.csv", "", FLIGHT_LINE),
]


def _make_report_lines(batch_id: str, job: str, tool: str, *lines: str) -> list[Row]:
    return make_numbered_lines(
        lines, 3, 2, batch_id=batch_id, job=job, dataset="flights_1", tool=tool
    )


def _make_carrier_line(key: str, flight_count: str = "5", mean: str = "1.0") -> str:
    return f"{key},{flight_count},-1.0,2.0,{mean},5.0E-4,1|2"


REPORT_LINES = [
    *_make_report_lines(
        "close",
        "job_1",
        "spark-core",
        "",
        "carrier,origin,flights",
        *(_make_carrier_line(f"T1,{key}", mean="0.1") for key in "ABCDE"),
        "T1",
        "T1,F,n/a",
    ),
    *_make_report_lines(
        "close",
        "job_1",
        "hive",
        _make_carrier_line("T1,A", mean="9"),
        _make_carrier_line("T1,A", mean="0.111"),
        _make_carrier_line("T1,B", "10", "0.112"),
        _make_carrier_line("T1,C", "009", ""),
        _make_carrier_line("T1,D", " 5.0", "1e-1"),
        _make_carrier_line("T1,E") + ",3",
        _make_carrier_line("t1,A", "99999999999999999999"),
        _make_carrier_line(",A"),
        "T1,",
    ),
    *_make_report_lines("headers", "job_2", "spark-core", "origin,month"),
    *_make_report_lines("headers", "job_2", "spark-sql", ""),
    *_make_report_lines(
        "other",
        "job_2",
        "flink",
        *(f"AAA,{m},1,,,1.0,,,-1,,x,N/D" for m in (10, 9, 9, "x")),
    ),
    *_make_report_lines("other", "job_3", "hive", "a,b,1"),
]

RUN_RECORDS = [
    run(HIVE_RUN, tool="hive", status="OK", engine_seconds=1.0, n_tasks=3),
    run(SPARK_RUN, engine_seconds=1.0, input_bytes=100, query_seconds=2.0),
    run(
        "tie-a", started_at=datetime(2026, 3, 8, 2, 30), batch_id="a", wall_seconds=0.0
    ),
    run(
        "tie-b",
        started_at=datetime(2026, 3, 8, 2, 30),
        batch_id="b",
        wall_seconds=1.0005,
    ),
    run(
        "zero",
        started_at=datetime(2026, 1, 1),
        dataset="flights_cleaned",
        wall_seconds=0.0,
    ),
    run(
        "half",
        started_at=datetime(2025, 3, 1),
        engine_seconds=1.2345,
        status="",
        batch_id="",
    ),
    run(
        "big",
        tool="flink",
        dataset="flights_250-8c",
        input_bytes=0,
        shuffle_write_bytes=0.0,
    ),
    run("bigger", tool="flink", dataset="flights_x", input_bytes=2**53 + 1),
    run(' a,"b"', env="aws", job="job_2", dataset="flights_x2", batch_id=""),
    run("slow-1", job="job_9", git_commit="b", wall_seconds=3.0),
    run("slow-2", job="job_9", git_commit="a", wall_seconds=0.0),
    run("arm-1", batch_id="esperimento-dest", dataset="d", wall_seconds=0.0),
    run("arm-2", batch_id="esperimento-dest", dataset="d-8c", input_bytes=80),
    run(
        "arm-3", batch_id="esperimento-dest", dataset="d", tool="hive", input_bytes=100
    ),
]

IMPORTED_TIMINGS = [
    {
        "env": "local",
        "tool": "spark-sql",
        "job": "job_1",
        "dataset": name,
        "wall_seconds": 7.0,
    }
    for name in ("flights_1", "flights_x5", "elsewhere")
]

RUN_FILES = [
    {"run_id": f"copied-{index}", "file_name": name, "content": content}
    for name in ("record.json", "stages.json", "notes.json")
    for index, content in enumerate(
        [
            "{}",
            "[]",
            "null",
            '\n{"run_id": "x", "timestamp": "soon", "repetition": "x", "wall_seconds": 3}\n',
            '{"timestamp": "2025-03-09T02:30:00", "input_bytes": 9007199254740993, "env": ""}',
            '{"status": "ok"} trailing',
            '{"status": "ok"}{"status": "ok"}',
            '{"status": "ok", "note": {"cut": [1,',
            '[{"stage_id": 3, "status": "", "tasks": [1]}, {}, {"stage_id": "Stage-3"}]',
            '[{"stage_id": 3}, 4]',
            '[{"stage_id": 3}, null]',
            '[{"stage_id": 3}]]',
        ]
    )
] + [{"run_id": "half", "file_name": "record.json", "content": '{"status": "failed"}'}]


def make_event_line(event_type: str, **fields: Any) -> str:
    """Build a JSON event log line, replacing underscores in field names with spaces."""
    return json.dumps(
        {"Event": f"SparkListener{event_type}", **_replace_key_underscores(fields)}
    )


def stage(stage_id: int | None, *metrics: tuple[str, Any], **fields: Any) -> str:
    """Build a ``StageCompleted`` event log line."""
    accumulables = [
        {"Name": f"internal.metrics.{name}", "Value": value} for name, value in metrics
    ]
    stage_info = {
        "Stage ID": stage_id,
        "Accumulables": accumulables,
        **_replace_key_underscores(fields),
    }
    return make_event_line("StageCompleted", Stage_Info=stage_info)


def _replace_key_underscores(fields: Row) -> Row:
    return {name.replace("_", " "): value for name, value in fields.items()}


BYTES_READ_METRIC = "input.bytesRead"

EVENT_LOG_LINES = [
    *make_numbered_lines(
        [
            make_event_line("ApplicationStart", Timestamp=5000),
            make_event_line("ApplicationStart", Timestamp=1000),
            make_event_line("JobEnd", Job_ID=8),
            make_event_line("JobEnd", Job_ID=5),
            make_event_line("JobStart", Job_ID=8, Stage_IDs=[1, None]),
            make_event_line("JobStart", Job_ID=2, Stage_IDs=[1, 2]),
            make_event_line("JobStart", Job_ID=2),
            make_event_line("JobStart", Stage_IDs=[3]),
            stage(
                1,
                (BYTES_READ_METRIC, 50),
                (BYTES_READ_METRIC, " 1e0"),
                Submission_Time=3000,
                Completion_Time=4000,
            ),
            stage(
                1,
                (BYTES_READ_METRIC, 50),
                (BYTES_READ_METRIC, "NaN"),
                Submission_Time=3500,
                Completion_Time=4500,
            ),
            stage(
                2,
                (BYTES_READ_METRIC, 60),
                (BYTES_READ_METRIC, [1]),
                (BYTES_READ_METRIC, None),
                (BYTES_READ_METRIC, True),
                Submission_Time=3000,
            ),
            stage(None, Completion_Time=2000),
            stage(
                3, Accumulables=7, Number_of_Tasks=4, Stage_Name="after a broken field"
            ),
            make_event_line("StageCompleted"),
            stage(4).replace("SparkListener", "Spark\\u004cistener"),
            stage(5) + " trailing",
            stage(6)[:-1],
            f"[{stage(7)}]",
            "{'Event': 'SparkListenerTaskEnd'}",
            '{"Event": "TaskEnd"}',
            " ",
            "",
        ],
        run_id=SPARK_RUN,
    ),
    *make_numbered_lines(
        [stage(1, Submission_Time=900), make_event_line("ApplicationEnd")],
        run_id="no start",
    ),
    *make_numbered_lines([""], run_id="20250230-250000-aws-hive-job_2-a-r1-b-r02"),
    *make_numbered_lines([stage(1, (BYTES_READ_METRIC, 5))], run_id=HIVE_RUN),
]

LAUNCH_LOG_TEMPLATE = (
    "Hadoop job information for Stage-{}: number of mappers: {}; number of reducers: 1"
)
PROGRESS_LOG_TEMPLATE = "2025-{} Stage-{} map = 5%,\treduce = 0%"

RUN_LOG_LINES = [
    *make_numbered_lines(
        [
            LAUNCH_LOG_TEMPLATE.format(1, 9),
            "INFO  : "
            + LAUNCH_LOG_TEMPLATE.format(1, 2)
            + " 1 row selected (9.0 seconds)",
            PROGRESS_LOG_TEMPLATE.format("03-09 03:00:01,500", 1),
            PROGRESS_LOG_TEMPLATE.format("03-09 01:59:59,250", 1),
            PROGRESS_LOG_TEMPLATE.format("03-09 02:30:00,000", 10),
            PROGRESS_LOG_TEMPLATE.format("02-30 00:00:00,000", 4)
            + " 1 row selected (0,25 seconds)",
            " " + PROGRESS_LOG_TEMPLATE.format("03-09 00:00:00,000", 5),
            "Stage-Stage-1: HDFS Read: 9 HDFS Write: 9 SUCCESS",
            "Stage-Stage-1:   HDFS Read: 1 HDFS Write: 2 FAIL then SUCCESS",
            "Stage-Stage-02: HDFS Read: 3 HDFS Write: 4 SUCCESS",
            "Stage-Stage-6: HDFS Read: 3 HDFS Write: 4 success",
            "No rows affected (1.5 seconds) 2 rows selected (7.0 seconds)",
            "No rows affected (3 seconds)",
            "INFO Errors",
            "x INFO error",
            "slf4j EXCEPTION",
            "SLF4J error",
        ],
        run_id=HIVE_RUN,
    ),
    *make_numbered_lines(
        ["error"] * 503, run_id="20251301-000000-yarn-spark-core-job_1-x-r1"
    ),
    *make_numbered_lines([""], run_id="x-hive-"),
]

EDGE_CASE_ROWS = {
    "flights_raw": RAW_FLIGHTS,
    "flight_updates": FLIGHT_UPDATES,
    "flights_clean": CLEAN_FLIGHTS,
    "dataset_lines": DATASET_LINES,
    "report_lines": REPORT_LINES,
    "run_records": RUN_RECORDS,
    "imported_timings": IMPORTED_TIMINGS,
    "run_files": RUN_FILES,
    "event_log_lines": EVENT_LOG_LINES,
    "run_log_lines": RUN_LOG_LINES,
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy each table in ``source_dir`` to its own directory and add a file of edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(source_table, table_dir / "ordinary.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            table_dir / "awkward.parquet",
        )
