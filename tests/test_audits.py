"""Tests for dataset and output profiling and audits, using hand-computed expected values."""

import pytest

from flightmill.plans import dataset_files, stored_outputs
from flightmill.queries import datasets, outputs
from tests.awkward_rows import FLIGHT_LINE, HEADER
from tests.comparing import assert_same_rows, get_physical_plan
from tests.rows import (
    DATASET_LINE_SCHEMA,
    REPORT_LINE_SCHEMA,
    create_df,
    make_numbered_lines,
    write_parquet,
)


def make_dataset_rows(files: dict[str, list[str]]):
    """Build one row per line from a mapping of ``dataset/file_name`` paths to file lines."""
    path_fields = {
        path: dict(zip(("dataset", "file_name"), path.split("/"))) for path in files
    }
    return [
        row
        for path, lines in files.items()
        for row in make_numbered_lines(lines, **path_fields[path])
    ]


def test_infers_narrowest_column_type_across_files(spark):
    files = {
        "d/1": ["a,b,c,d,e", "1,1,1,1,", "a,b,c,d,e"],
        "d/2": ["d,c,b", "NaN,1.0,3000000000"],
    }
    schemas_df = dataset_files.infer_schemas(
        create_df(spark, DATASET_LINE_SCHEMA, make_dataset_rows(files))
    )
    expected_types = ["int", "bigint", "double", "string", "string"]
    assert_same_rows(
        schemas_df.drop("dataset"), zip("abcde", expected_types, [1, 2, 2, 2, 0])
    )


def test_catalog_counts_bytes_with_newlines_and_rows_without_headers(spark):
    files = {
        "flights_x2/1": ["ab", "é"],
        "flights_x2/2": ["ab"],
        "scratch/1": ["a", "", "b"],
    }
    assert_same_rows(
        dataset_files.catalog(
            create_df(spark, DATASET_LINE_SCHEMA, make_dataset_rows(files))
        ),
        [
            ("flights_x2", 2, 1, 9, 0.0, 200, "replica"),
            ("scratch", 1, 2, 5, 0.0, None, None),
        ],
    )


def test_audit_requires_samples_to_be_subsets_and_replicas_to_be_exact(spark):
    lines_by_suffix = {
        "cleaned": "aabc",
        "50": "ab",
        "20": "bbc",
        "x2": "aaaabbcc",
        "x3": "aaaaaabbbd",
    }
    files = {
        f"flights_{suffix}/1": ["header", *lines]
        for suffix, lines in lines_by_suffix.items()
    }
    assert_same_rows(
        dataset_files.audit_derived_datasets(
            create_df(spark, DATASET_LINE_SCHEMA, make_dataset_rows(files))
        ),
        [
            ("flights_50", "flights_cleaned", 2, 0, 0, True),
            ("flights_20", "flights_50", 3, 2, 0, False),
            ("flights_x2", "flights_cleaned", 8, 0, 0, True),
            ("flights_x3", "flights_cleaned", 10, 1, 3, False),
        ],
    )


def test_incomplete_and_empty_replicas_differ_from_baseline(spark, tmp_path):
    row_counts = {"cleaned": 1, "x2": 0, "x3": 3, "x5": 4}
    files = {
        f"flights_{suffix}/1": [HEADER, *[FLIGHT_LINE] * n]
        for suffix, n in row_counts.items()
    }
    write_parquet(
        tmp_path / "dataset_lines.parquet",
        DATASET_LINE_SCHEMA,
        make_dataset_rows(files),
    )
    assert_same_rows(
        datasets.replica_report_differences(spark, str(tmp_path)),
        [
            ("flights_x2", "T1", "AAA", "only_in_baseline", None, None, None),
            ("flights_x5", "T1", "AAA", "cell", "flights", "5", "4"),
        ],
    )


def test_audit_detects_malformed_rows_duplicate_keys_and_wrong_sort_order(spark):
    line_prefixes = ["T1,A,9", "T1,B,10", "T2,A,5", "T1,A,1"]
    carrier_lines = [
        "carrier,origin,flights",
        *(f"{prefix},,,,0.0,1" for prefix in line_prefixes),
        "T3,A",
        "",
    ]
    airport_lines = [f"AAA,{month},1,,,0,,,0,,,N/D" for month in (2, 10, "x")]
    output_key = {"batch_id": "b", "dataset": "d", "tool": "hive"}
    rows = make_numbered_lines(
        carrier_lines, job="job_1", **output_key
    ) + make_numbered_lines(airport_lines, job="job_2", **output_key)
    audit_df = stored_outputs.audit(create_df(spark, REPORT_LINE_SCHEMA, rows)).drop(
        *output_key
    )
    assert_same_rows(audit_df, [("job_1", 5, 1, 1, 2), ("job_2", 3, 1, 0, 0)])


@pytest.mark.parametrize(
    "query",
    [
        outputs.verify_report_outputs,
        outputs.archive_report_outputs,
        outputs.audit_report_outputs,
    ],
)
def test_stored_outputs_are_scanned_twice(spark, small_dir, stored_plans, query):
    final_plan = get_physical_plan(query(spark, small_dir))
    plans = "".join([final_plan, *stored_plans["write"], *stored_plans["checkpoint"]])
    assert plans.count("report_lines.parquet") == 2
