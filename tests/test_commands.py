"""End-to-end tests that run the batch jobs through the CLI and check their output files."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flightmill.cli import JOBS, build_parser, main
from flightmill.jobs import history, importing, reporting
from flightmill.queries import all_queries
from flightmill.schemas import (
    AIRPORT_REPORT_SCHEMA,
    CARRIER_REPORT_SCHEMA,
    IMPORTED_TIMING_SCHEMA,
    RAW_FLIGHT_SCHEMA,
    RUN_RECORD_SCHEMA,
)
from flightmill.sources.sinks import write_table
from flightmill.sources.tables import read_table
from tests.awkward_rows import (
    HEADER,
    HIVE_RUN,
    LAUNCH_LOG_TEMPLATE,
    PROGRESS_LOG_TEMPLATE,
    BYTES_READ_METRIC,
    SPARK_RUN,
    make_event_line,
    stage,
)
from tests.comparing import assert_same_rows
from tests.rows import (
    create_df,
    read_part_files,
    make_raw_flight,
    run,
    write_files,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("spark")


def run_command(name, *flags, **options):
    """Run a CLI command, passing ``options`` as ``--option value``, and return its exit code."""
    arguments = [name, *flags]
    for option, value in options.items():
        values = value if isinstance(value, list) else [value]
        arguments += [f"--{option.replace('_', '-')}", *map(str, values)]
    return main(arguments)


def read_csv_data_lines(csv_dir):
    """Assert that every CSV part file starts with the header, and return a Counter of data lines."""
    files = read_part_files(csv_dir)
    assert {lines[0] for lines in files} == {HEADER}
    return Counter(line for lines in files for line in lines[1:])


def read_json_rows(json_dir):
    return [json.loads(line) for lines in read_part_files(json_dir) for line in lines]


@pytest.fixture(scope="module")
def raw_csv(spark, tmp_path_factory):
    rows = [
        make_raw_flight(flight_number, dep_delay=float(flight_number % 90))
        for flight_number in range(400)
    ]
    rows += [make_raw_flight(0, dep_delay=0.0), make_raw_flight(-1, diverted=1)]
    rows += [
        make_raw_flight(
            -2, cancelled=1, cancellation_code="A", origin_city_name='A, "B"'
        )
    ]
    raw_dir = str(tmp_path_factory.mktemp("raw"))
    raw_df = create_df(spark, RAW_FLIGHT_SCHEMA, rows)
    write_table(raw_df.select(*reversed(raw_df.columns)), raw_dir, "csv")
    return raw_dir


@pytest.fixture
def datasets(tmp_path):
    file_contents = {
        "flights_1/a.csv": f"{HEADER}\n10,T2,AAA,BBB,1,2,0,,\n2,T1,AAA,BBB,70,80,0,,DELAY_NAS\n",
        "flights_1/b.csv": f"{HEADER}\n" + 2 * "2,T1,ZZZ,BBB,,,1.0,CANC_NAS,\n",
        "flights_1-8c/a.csv": f"{HEADER.replace('dest,', '')}\n3,T1,AAA,1,2,0,,\n",
    }
    return Path(write_files(tmp_path / "datasets", file_contents))


CARRIER_LINES = [
    "T1,ZZZ,2,,,,1.0,2",
    "T1,AAA,1,80.0,80.0,80.0,0.0,2",
    "T2,AAA,1,2.0,2.0,2.0,0.0,10",
]
AIRPORT_LINES = [
    ",".join(AIRPORT_REPORT_SCHEMA.names),
    "AAA,2,0,,,0,,,1,70.0,80.0,DELAY_NAS",
    "AAA,10,1,1.0,2.0,0,,,0,,,N/D",
    "ZZZ,2,0,,,0,,,0,,,CANC_NAS",
]


@pytest.mark.parametrize(
    "name", [job.__name__.replace("_", "-") for job in JOBS] + ["query"]
)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([name, "--help"])
    assert exc_info.value.code == 0
    assert name in capsys.readouterr().out


def test_docs_list_every_command_and_query():
    repo_root = Path(__file__).parents[1]
    readme = (repo_root / "README.md").read_text()
    query_docs = (repo_root / "docs/queries.md").read_text()
    assert all(f"`{job.__name__.replace('_', '-')}`" in readme for job in JOBS)
    assert all(f"`{name}`" in query_docs for name in all_queries())


def test_prepare_overwrites_its_output_in_either_layout(raw_csv, tmp_path):
    assert run_command("prepare", input=raw_csv, output=tmp_path) == 0
    lines = read_csv_data_lines(tmp_path)
    assert lines.total() == 401
    assert "3,T1,AAA,BBB,,,1,CANC_CARRIER," in lines

    assert run_command("prepare", "--no-keep-dest", input=raw_csv, output=tmp_path) == 0
    assert {lines[0] for lines in read_part_files(tmp_path)} == {
        HEADER.replace("dest,", "")
    }


def test_publish_writes_nested_datasets_and_overwrites_stale_files_on_rerun(
    raw_csv, tmp_path
):
    datasets_dir = tmp_path / "sets"
    dataset_names = [
        f"flights_{suffix}" for suffix in (1, 20, 50, 70, "cleaned", "x2", "x5")
    ]

    def publish():
        assert (
            run_command(
                "publish",
                input=raw_csv,
                output=datasets_dir,
                quality=tmp_path / "quality",
            )
            == 0
        )
        return [read_csv_data_lines(datasets_dir / name) for name in dataset_names]

    published = publish()
    assert all(smaller <= larger for smaller, larger in zip(published, published[1:]))
    assert published[-1] == {line: 5 * count for line, count in published[4].items()}
    write_files(datasets_dir, {"flights_20/part-stale.csv": "left by a stopped run"})
    assert publish() == published

    derived_dir = tmp_path / "cut"
    run_command(
        "cut-samples",
        input=datasets_dir / "flights_cleaned",
        output=derived_dir,
        fractions=[0.2, 0.07],
    )
    run_command(
        "replicate",
        input=datasets_dir / "flights_cleaned",
        output=derived_dir,
        factors=2,
    )
    assert (
        read_csv_data_lines(derived_dir / "flights_7")
        <= read_csv_data_lines(derived_dir / "flights_20")
        == published[1]
    )
    assert read_csv_data_lines(derived_dir / "flights_x2") == published[5]

    [quality_report] = read_json_rows(tmp_path / "quality")
    assert quality_report["source"] == raw_csv
    assert datetime.fromisoformat(quality_report["created_at"])
    assert [step["rows"] for step in quality_report["steps"]] == [
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        0,
    ]
    assert all(step["kind"] and step["description"] for step in quality_report["steps"])


def test_publish_stops_at_first_failed_stage(raw_csv, tmp_path):
    write_files(tmp_path, {"a_file": ""})
    with pytest.raises(Exception, match="a_file"):
        run_command(
            "publish",
            input=raw_csv,
            output=tmp_path / "sets",
            quality=tmp_path / "a_file/q",
        )
    assert not (tmp_path / "sets").exists()


def test_sampling_preserves_raw_string_values(tmp_path):
    line = '03, t1 ,AAA,"",1.20E2,n/a,1.0,,None'
    input_dir = write_files(tmp_path / "in", {"a.csv": f"{HEADER}\n{line}\n"})
    run_command("cut-samples", input=input_dir, output=tmp_path, fractions=1)
    assert read_csv_data_lines(tmp_path / "flights_100") == {line: 1}
    with pytest.raises(ValueError, match="whole percents"):
        run_command("cut-samples", input=input_dir, output=tmp_path, fractions=0.005)


def test_each_report_is_written_as_single_sorted_file_and_previewed(
    datasets, tmp_path, capsys
):
    run_command(
        "report-carriers", input=datasets / "flights_1", output=tmp_path / "out"
    )
    assert read_part_files(tmp_path / "out") == [
        [",".join(CARRIER_REPORT_SCHEMA.names), *CARRIER_LINES]
    ]
    preview = capsys.readouterr().out
    assert preview.index("ZZZ") < preview.index("AAA")

    run_command(
        "report-airports", input=datasets / "flights_1", output=tmp_path / "out"
    )
    assert read_part_files(tmp_path / "out") == [AIRPORT_LINES]


def test_writes_one_sorted_report_per_dataset_partition(spark, datasets, tmp_path):
    output_dir = tmp_path / "out"
    run_command("report-airports-per-folder", input=datasets, output=output_dir)
    assert read_part_files(output_dir / "dataset=flights_1") == [AIRPORT_LINES]

    write_files(output_dir, {"dataset=gone/part-0.csv": "left by an earlier run"})
    run_command(
        "report-carriers-external",
        input=datasets,
        output=output_dir,
        table="positional",
    )
    assert read_part_files(output_dir / "dataset=flights_1") == [CARRIER_LINES]
    assert read_part_files(output_dir / "dataset=flights_1-8c") == [
        ["T1,AAA,1,2.0,2.0,2.0,0.0,3"]
    ]
    assert not (output_dir / "dataset=gone").exists()
    assert not spark.catalog.tableExists("positional")
    assert (datasets / "flights_1/a.csv").exists()


def test_per_folder_report_fails_when_given_single_dataset_instead_of_root(
    datasets, tmp_path
):
    assert (
        run_command(
            "report-airports-per-folder", input=datasets / "flights_1", output=tmp_path
        )
        == 1
    )


def test_reimporting_dataset_overwrites_its_flights_and_quarantined_rows(
    spark, datasets, tmp_path
):
    output_paths = {"table": tmp_path / "table", "quarantine": tmp_path / "quarantine"}

    def read_output(name, *columns):
        return spark.read.parquet(str(output_paths[name])).select(*columns)

    valid_csv = "origin,month,cancelled\nCCC,1,0\n"
    write_files(datasets, {"flights_1/c.csv": f"{valid_csv}\nCCC,1\nCCC,x,0\n"})
    assert run_command("import-datasets", input=datasets, **output_paths) == 0
    assert read_output("table", "origin").count() == 6
    assert_same_rows(
        read_output("quarantine", "file_name", "line_no", "outcome", "line"),
        [
            ("c.csv", 4, "field_count", "CCC,1"),
            ("c.csv", 5, "unreadable_number", "CCC,x,0"),
        ],
    )
    corrected_dir = write_files(tmp_path / "mended", {"flights_1/c.csv": valid_csv})
    assert run_command("import-datasets", input=corrected_dir, **output_paths) == 0
    expected = [("flights_1", "CCC"), ("flights_1-8c", "AAA")]
    assert_same_rows(read_output("table", "dataset", "origin"), expected)
    assert read_output("quarantine", "line").isEmpty()


def test_import_fails_on_row_count_mismatch(datasets, tmp_path, monkeypatch):
    original_replace_folders = importing.replace_folders
    monkeypatch.setattr(
        importing,
        "replace_folders",
        lambda df, *args: original_replace_folders(df.limit(1), *args),
    )
    output_paths = {"table": tmp_path / "table", "quarantine": tmp_path / "quarantine"}
    assert run_command("import-datasets", input=datasets, **output_paths) == 1


def test_raw_to_reports_fails_when_reports_do_not_reconcile(
    raw_csv, tmp_path, monkeypatch
):
    original_airport_report = reporting.airport_report
    monkeypatch.setattr(
        reporting,
        "airport_report",
        lambda df: original_airport_report(df.filter("dep_delay > 0")),
    )
    assert run_command("raw-to-reports", input=raw_csv, output=tmp_path) == 1


def test_sql_runs_over_named_tables_with_typed_parameters(datasets, tmp_path):
    run_command(
        "run-sql",
        sql="SELECT origin, arr_delay + :extra AS late FROM f WHERE op_unique_carrier = :carrier",
        tables=f"f={datasets / 'flights_1'}",
        parameters=["extra=1", "carrier=T2"],
        output=tmp_path / "out",
    )
    output_lines = [
        line for lines in read_part_files(tmp_path / "out") for line in lines[1:]
    ]
    assert output_lines == ["AAA,3.0"]


def test_compare_tables_fails_when_difference_exceeds_tolerance(tmp_path):
    write_files(
        tmp_path, {f"{x}/a.csv": f"origin,avg_arr_delay\nAAA,1.0{x}\n" for x in "01"}
    )
    paths = {
        "baseline": tmp_path / "0",
        "candidate": tmp_path / "1",
        "output": tmp_path / "out",
    }
    assert (
        run_command(
            "compare-tables", **paths, keys="origin", tolerances="avg_arr_delay=0.01"
        )
        == 0
    )
    assert run_command("compare-tables", **paths, keys="origin") == 1


@pytest.fixture
def stored_outputs(tmp_path):
    report_text = "\n".join(CARRIER_LINES)
    file_contents = {
        "spark-core/part-0": f"a,b,c\n{CARRIER_LINES[0]}\n",
        "spark-core/part-1": "\n".join(CARRIER_LINES[1:]),
        "spark-sql/part-0": f"\nx,y,z\n{report_text}",
        "hive/000000_0": report_text.replace("80.0,0.0", "80.02,0.0"),
    }
    write_files(tmp_path / "outputs/b1/job_1/flights_1", file_contents)
    return tmp_path / "outputs"


def test_verification_fails_on_mismatch_and_reports_it(stored_outputs, tmp_path):
    output_dir = tmp_path / "out"
    assert (
        run_command(
            "verify-outputs",
            input=stored_outputs,
            output=output_dir,
            candidates="spark-sql",
        )
        == 0
    )
    assert run_command("verify-outputs", input=stored_outputs, output=output_dir) == 1
    [[_, first_difference]] = read_part_files(output_dir / "first_differences")
    assert first_difference == "b1,job_1,flights_1,hive,1,T1,AAA,,6,80.0,80.02"


def test_verification_fails_with_no_outputs_to_compare(
    stored_outputs, tmp_path, capsys
):
    (tmp_path / "none").mkdir()
    cases = [
        ({"input": stored_outputs / "b1/job_1"}, "does not fit the layout"),
        ({"input": tmp_path / "none"}, "no outputs to compare"),
        ({"input": stored_outputs, "job": "job_2"}, "holds nothing for"),
    ]
    for options, expected_error in cases:
        assert run_command("verify-outputs", **options, output=tmp_path / "out") == 1
        assert expected_error in capsys.readouterr().err


def test_current_outputs_overwrite_older_ones_and_verification_applies_filters(
    stored_outputs, tmp_path
):
    current_dir = tmp_path / "current"
    report_text = "\n".join(CARRIER_LINES)
    runs = [
        run(tool, batch_id="b1", tool=tool)
        for tool in ("spark-core", "spark-sql", "hive")
    ]

    def publish():
        runs_path = write_parquet(
            tmp_path / f"{len(runs)}.parquet", RUN_RECORD_SCHEMA, runs
        )
        paths = {
            "runs": runs_path,
            "output": current_dir,
            "verdicts": tmp_path / "verdicts",
        }
        return run_command("publish-current-outputs", input=stored_outputs, **paths)

    assert publish() == 1
    write_files(stored_outputs / "b2/job_1/flights_1", {"hive/0": report_text})
    write_files(stored_outputs / "b3/job_1/flights_1", {"hive/0": "cut short"})
    runs.append(run("newer", batch_id="b2", tool="hive"))
    runs.append(run("newest", batch_id="b3", tool="hive", status="failed"))
    assert publish() == 0
    assert (
        sum(read_part_files(current_dir / "hive/job_1/local/flights_1"), [])
        == CARRIER_LINES
    )
    assert sum(read_part_files(current_dir / "spark-sql/job_1/local/flights_1"), [])[
        :2
    ] == ["", "x,y,z"]

    # Deliberately unreadable: the file is plain text with a .gz extension.
    write_files(current_dir, {"hive/job_2/yarn/flights_1/part-0.gz": report_text})
    paths = {"input": current_dir, "output": tmp_path / "out", "layout": "current"}
    assert (
        run_command(
            "verify-outputs", **paths, job="job_1", dataset="flights_1", env="local"
        )
        == 0
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_command("verify-outputs", **paths, env="yarn")


def test_default_archive_preserves_line_order_of_each_output(stored_outputs, tmp_path):
    run_command("archive-outputs", input=stored_outputs, output=tmp_path / "archive")
    header = ",".join(CARRIER_REPORT_SCHEMA.names)
    hive_lines = [line.replace("80.0,0.0", "80.02,0.0") for line in CARRIER_LINES]
    for subdir in ("outputs", "previews"):
        files = sorted((tmp_path / "archive" / subdir).glob("part-*"))
        lines = [
            line for file in files for line in pq.read_table(file)["line"].to_pylist()
        ]
        assert lines == [header, *hive_lines, *[header, *CARRIER_LINES] * 2]


def test_rolls_up_single_report_for_carrier_or_airport(tmp_path):
    output_dir = tmp_path / "out"

    def read_sorted_lines(name):
        return sorted(
            line for lines in read_part_files(output_dir / name) for line in lines[1:]
        )

    carrier_report_dir = write_files(
        tmp_path / "carriers", {"part-0": "\n".join(CARRIER_LINES)}
    )
    run_command(
        "roll-up-reports",
        input=carrier_report_dir,
        output=output_dir,
        single_report="job_1",
        carrier="T2",
    )
    assert read_sorted_lines("top_airports") == ["T2,1,AAA,1,2.0"]
    assert read_sorted_lines("overviews")[1] == "carrier,T2,2,1,1,2.0,0.0"

    airport_report_dir = write_files(
        tmp_path / "airports", {"part-0": "\n".join(AIRPORT_LINES)}
    )
    run_command(
        "roll-up-reports",
        input=airport_report_dir,
        output=output_dir,
        single_report="job_2",
        airport="ZZZ",
    )
    assert read_sorted_lines("band_series") == [
        "ZZZ,2,high,0,,",
        "ZZZ,2,low,0,,",
        "ZZZ,2,medium,0,,",
    ]
    assert read_sorted_lines("overviews") == [
        "airport,AAA,1,2,2,,",
        "airport,ZZZ,2,1,0,,",
        "cause,CANC_NAS,1,1,,,",
        "cause,DELAY_NAS,2,1,,,",
    ]


def test_outputs_are_archived_with_single_header_and_loaded_with_typed_columns(
    spark, stored_outputs, tmp_path
):
    run_command(
        "archive-outputs",
        "--as-files",
        input=stored_outputs,
        output=tmp_path / "archive",
    )
    for subdir in ("outputs", "previews"):
        [partition_dir] = (tmp_path / "archive" / subdir).glob("*/*/*/tool=spark-core")
        assert sum(read_part_files(partition_dir), []) == [
            ",".join(CARRIER_REPORT_SCHEMA.names),
            *CARRIER_LINES,
        ]

    run_command("load-outputs", input=stored_outputs, output=tmp_path / "typed")
    totals_df = (
        read_table(spark, str(tmp_path / "typed")).groupBy("tool").sum("flights")
    )
    assert_same_rows(totals_df, [("spark-core", 4), ("spark-sql", 4), ("hive", 4)])


@pytest.fixture
def run_folders(tmp_path):
    """Create run directories with synthetic logs and one deliberately truncated record."""
    events = [
        make_event_line("ApplicationStart", Timestamp=1000),
        stage(0, (BYTES_READ_METRIC, 7), Submission_Time=1500, Completion_Time=2000),
        make_event_line("ApplicationEnd", Timestamp=3500),
    ]
    console_lines = [
        PROGRESS_LOG_TEMPLATE.format("01-01 00:00:05,000", 1),
        PROGRESS_LOG_TEMPLATE.format("01-01 00:00:01,000", 2),
        LAUNCH_LOG_TEMPLATE.format(2, 3),
        "No rows affected (4,0 seconds)",
    ]
    file_contents = {
        f"{SPARK_RUN}/events/app-1": "\n".join(events),
        f"{SPARK_RUN}/record.json": json.dumps(
            {"status": "failed", "n_tasks": 3}, indent=1
        ),
        f"{SPARK_RUN}/stages.json": json.dumps(
            [{"stage_id": 0}, {"tasks": 2}], indent=1
        ),
        f"{HIVE_RUN}/log.txt": "\n".join(console_lines),
        f"{HIVE_RUN}/record.json": '{\n "status": "ok",\n',
        "new/record.json": "{}",
    }
    return write_files(tmp_path / "runs", file_contents)


@pytest.fixture
def records(tmp_path):
    rows = [run(SPARK_RUN), run(HIVE_RUN, tool="hive", started_at=datetime(2025, 7, 1))]
    rows.append(run("old", batch_id="other", started_at=datetime(2025, 1, 1)))
    return write_parquet(tmp_path / "records.parquet", RUN_RECORD_SCHEMA, rows)


def test_stages_are_written_as_json_by_run_with_nulls_preserved(run_folders, tmp_path):
    output_dir = tmp_path / "out"
    run_command(
        "extract-spark-stages", input=run_folders, output=output_dir, pattern="app-*"
    )
    [stage_row] = read_json_rows(output_dir)
    assert (stage_row["run_id"], stage_row["job_id"], stage_row["start_s"]) == (
        SPARK_RUN,
        None,
        0.5,
    )

    options = {"input": run_folders, "output": output_dir, "pattern": "log.txt"}
    run_command("extract-mapreduce-stages", "--folder-per-run", **options)
    stages = read_json_rows(output_dir / f"run_id={HIVE_RUN}")
    assert [(s["stage_id"], s["mappers"]) for s in stages] == [
        ("Stage-2", 3),
        ("Stage-1", None),
    ]


def test_searches_and_tails_imported_logs(run_folders, tmp_path):
    lines_dir = tmp_path / "lines"
    output_dir = tmp_path / "out"
    run_command("import-lines", input=run_folders, output=lines_dir, pattern="log.txt")
    run_command("search-logs", input=lines_dir, output=output_dir, text="MAP =", tail=1)
    assert [row["line_no"] for row in read_json_rows(output_dir)] == [2]
    run_command("search-logs", input=lines_dir, output=output_dir, tail=1)
    assert [row["line_no"] for row in read_json_rows(output_dir)] == [4]


def test_in_place_record_completion_recovers_from_interrupted_write(
    run_folders, records, tmp_path, monkeypatch
):
    def simulate_interrupted_write(df, path, file_format):
        write_table(df.limit(0), path, file_format)
        raise KeyboardInterrupt

    def run_complete_records(input_path):
        run_command(
            "complete-records",
            input=input_path,
            event_logs=run_folders,
            console_logs=run_folders,
            output=tmp_path / "out",
            event_pattern="app-*",
            console_pattern="log.txt",
        )
        return sorted(
            read_json_rows(tmp_path / "out"), key=lambda record: record["run_id"]
        )

    completed_records = run_complete_records(records)
    assert [record["overhead_seconds"] for record in completed_records] == [
        6.0,
        7.5,
        None,
    ]
    assert all(
        record.keys() > set(RUN_RECORD_SCHEMA.names) for record in completed_records
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(history, "write_table", simulate_interrupted_write)
        run_complete_records(tmp_path / "out")
    assert run_complete_records(tmp_path / "out") == completed_records


def test_publish_figures_includes_only_runs_since_quality_report(
    raw_csv, datasets, tmp_path
):
    runs = [
        run(str(day), started_at=datetime(2025, 6, day), wall_seconds=day)
        for day in (1, 2, 4)
    ]
    run_command(
        "report-quality",
        input=raw_csv,
        output=tmp_path / "quality",
        created_at="2025-06-02",
    )
    run_command(
        "publish-figures",
        quality=tmp_path / "quality",
        datasets=datasets,
        runs=write_parquet(tmp_path / "runs.parquet", RUN_RECORD_SCHEMA, runs),
        timings=write_parquet(tmp_path / "timings.parquet", IMPORTED_TIMING_SCHEMA, []),
        output=tmp_path / "out",
    )
    [metric_lines] = read_part_files(tmp_path / "out/figures")
    assert set(metric_lines) > {
        "benchmark_results,local:spark-sql:job_1:flights_1,wall_seconds,3.0",
        "dataset_catalog,flights_1,row_count,4.0",
        "newest_run,4,wall_seconds,4.0",
        "quality_report,excluded,diverted,1.0",
    }
    assert read_part_files(tmp_path / "out/timing_matrix")[0][1:] == [
        "local,job_1,spark-sql,3.0,,,,,,"
    ]


def test_run_folders_are_loaded_and_corrupt_files_skipped(spark, run_folders, tmp_path):
    timings_csv = "env,tool,job,dataset,wall_seconds\naws,hive,job_1,flights_1,3\n"
    timings_dir = write_files(tmp_path / "sheet", {"a.csv": timings_csv})
    imported_id = "aws-emr-hive-job_1-flights_1"
    run_command(
        "load-history",
        input=run_folders,
        timings=timings_dir,
        output=tmp_path / "history",
    )
    assert_same_rows(
        read_table(spark, str(tmp_path / "history")).select(
            "run_id", "status", "n_tasks"
        ),
        [(SPARK_RUN, "failed", 3), ("new", None, None), (imported_id, "ok", None)],
    )
    run_command("load-stages", input=run_folders, output=tmp_path / "stages")
    stages_df = read_table(spark, str(tmp_path / "stages")).select(
        "position", "stage_id", "tasks"
    )
    assert_same_rows(stages_df, [(1, "0", None), (2, None, 2)])


def test_merge_run_files_is_idempotent(spark, run_folders, records, tmp_path):
    expected = [(SPARK_RUN, "failed"), (HIVE_RUN, "ok"), ("old", "ok"), ("new", None)]
    for _ in range(2):
        run_command(
            "merge-run-files",
            input=run_folders,
            table=tmp_path / "history",
            initial=records,
        )
        merged_df = read_table(spark, str(tmp_path / "history"))
        assert merged_df.columns == RUN_RECORD_SCHEMA.names
        assert_same_rows(merged_df.select("run_id", "status"), expected)


def test_filtered_runs_are_exported_newest_first(records, tmp_path):
    def export_run_ids(**filters):
        run_command("export-runs", input=records, output=tmp_path / "out", **filters)
        return [
            line.split(",")[0]
            for lines in read_part_files(tmp_path / "out")
            for line in lines[1:]
        ]

    assert export_run_ids() == [HIVE_RUN, SPARK_RUN, "old"]
    assert export_run_ids(batches="other") == ["old"]
    assert export_run_ids(since="2025-06-01", tools=["spark-sql", "spark-core"]) == [
        SPARK_RUN
    ]


def test_query_prints_or_writes_results(small_dir, tmp_path, capsys):
    run_command("query", "--name", "dataset_catalog", data_dir=small_dir)
    assert "flights_cleaned" in capsys.readouterr().out
    run_command("query", "--name", "run_totals", data_dir=small_dir, output=tmp_path)
    assert [len(lines) for lines in read_part_files(tmp_path)] == [2]
