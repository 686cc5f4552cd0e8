"""Tests for event log and run file plans, using synthetic data and hand-computed results."""

from datetime import datetime

import pytest

from flightmill.operators.sequences import WINDOW_LIMIT_SETTING
from flightmill.plans import event_logs, run_records
from flightmill.schemas import LOG_LINE_SCHEMA, RUN_RECORD_SCHEMA
from tests.awkward_rows import BYTES_READ_METRIC, make_event_line, stage
from tests.comparing import assert_same_rows
from tests.rows import RUN_FILE_SCHEMA, create_df, make_numbered_lines, run

APP_LIFECYCLE_EVENTS = [
    make_event_line("ApplicationStart", Timestamp=0),
    make_event_line("ApplicationEnd", Timestamp=100_000),
]


def make_stage_event(start_s: int | None, end_s: int | None, *metrics):
    """Build a stage event from start and end times in seconds since application start."""
    times_ms = [
        None if seconds is None else 1_000 * seconds for seconds in (start_s, end_s)
    ]
    return stage(1, *metrics, Submission_Time=times_ms[0], Completion_Time=times_ms[1])


def create_logs_df(spark, lines_by_run):
    rows = [
        row
        for run_id, lines in lines_by_run.items()
        for row in make_numbered_lines(lines, run_id=run_id)
    ]
    return create_df(spark, LOG_LINE_SCHEMA, rows)


def create_run_files_df(spark, file_name, contents):
    rows = [
        {"run_id": text, "file_name": file_name, "content": text} for text in contents
    ]
    return create_df(spark, RUN_FILE_SCHEMA, rows)


@pytest.mark.parametrize("window_limit", [2, 100])
def test_run_time_breakdown_sums_to_engine_time(spark, configure, window_limit):
    configure(WINDOW_LIMIT_SETTING, window_limit)
    lines_by_run = {
        "overlap": [
            *APP_LIFECYCLE_EVENTS,
            make_stage_event(10, 30),
            make_stage_event(20, 40),
            make_stage_event(40, 45),
            make_stage_event(60, 70),
        ],
        "half timed": [
            *APP_LIFECYCLE_EVENTS,
            make_stage_event(10, 11),
            make_stage_event(None, 50),
            make_stage_event(60, None),
        ],
        "outlasting": [*APP_LIFECYCLE_EVENTS, make_stage_event(90, 120)],
        "no stage": APP_LIFECYCLE_EVENTS,
        "no ends": [make_stage_event(5, 7)],
        "broken": ["{"],
    }
    assert_same_rows(
        event_logs.compute_run_time_breakdown(create_logs_df(spark, lines_by_run)),
        [
            ("overlap", 100.0, 10.0, 45.0, 15.0, 30.0, 2),
            ("half timed", 100.0, 10.0, 1.0, 0.0, 89.0, 1),
            ("outlasting", 100.0, 90.0, 10.0, 0.0, 0.0, 1),
            ("no stage", 100.0, 100.0, 0.0, 0.0, 0.0, 0),
            ("no ends", None, 0.0, 2.0, 0.0, 0.0, 1),
            ("broken", None, 0.0, 0.0, 0.0, 0.0, 0),
        ],
    )


def test_full_scans_read_over_half_of_input_and_are_numbered_by_start_time(
    spark, stored_plans
):
    stages = [
        make_stage_event(8, 9, (BYTES_READ_METRIC, 51)),
        make_stage_event(5, 6, (BYTES_READ_METRIC, 50)),
        make_stage_event(2, 4, (BYTES_READ_METRIC, 100)),
    ]
    lines = create_logs_df(
        spark, {"sized": [*APP_LIFECYCLE_EVENTS, *stages], "unsized": stages}
    )
    runs = create_df(
        spark, RUN_RECORD_SCHEMA, [run("sized", input_bytes=100), run("unsized")]
    )
    scans = event_logs.find_full_scans(lines, runs).select(
        "scan_no", "scans", "start_s", "duration_s"
    )
    assert_same_rows(scans, [(1, 2, 2.0, 2.0), (2, 2, 8.0, 1.0)])
    assert len(stored_plans["checkpoint"]) <= 3


def test_partial_timestamps_and_nested_values_parse_as_null(spark):
    started_at = datetime(2025, 3, 4, 5, 6, 7)
    expected = {
        '{"timestamp": 2025, "env": {"a": 1}, "status": [1]}': (None, None, None),
        '{"timestamp": "2025-03", "env": "[1]", "status": "{}"}': (None, "[1]", "{}"),
        '{"timestamp": "2025-03-04T05:06:07", "env": null}': (started_at, None, None),
    }
    contents = [*expected, '{"status":"ok"}],"x":[']
    records = run_records.parse_records(
        create_run_files_df(spark, "record.json", contents)
    )
    expected_rows = [(text, *values) for text, values in expected.items()]
    assert_same_rows(
        records.select("run_id", "started_at", "env", "status"), expected_rows
    )


def test_parse_stages_nulls_nested_values_and_drops_malformed_json(spark):
    contents = ['[{"stage_id": 3, "name": {"a": 1}}]', '[{"stage_id": 4}]],"x":[']
    stages = run_records.parse_stages(
        create_run_files_df(spark, "stages.json", contents)
    )
    assert_same_rows(stages.select("stage_id", "name"), [("3", None)])
