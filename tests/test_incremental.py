"""Tests for upserts, incremental report refreshes and resumable backfills."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest

from flightmill.errors import CheckFailed
from flightmill.jobs import corrections, history
from flightmill.jobs.backfill import MonthlyTable, backfill
from flightmill.plans.airport_report import airport_report
from flightmill.plans.cleaning import clean_flights
from flightmill.plans.corrections import flight_partition_expr, summarize_update_impact
from flightmill.schemas import (
    FLIGHT_UPDATE_SCHEMA,
    RAW_FLIGHT_SCHEMA,
    RUN_RECORD_SCHEMA,
)
from flightmill.sources import snapshots
from flightmill.sources.snapshots import SnapshotTable
from flightmill.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.rows import (
    RUN_FILE_SCHEMA,
    create_df,
    make_raw_flight,
    run,
    update,
    write_parquet,
)

BASE_FLIGHTS = [
    make_raw_flight(1),
    make_raw_flight(2, origin="GON"),
    make_raw_flight(3, origin="MOV"),
    make_raw_flight(4, fl_date=date(2024, 9, 1), month=9),
]
EARLY_UPDATES = [
    update(1, 1, 1, dep_delay=20.0),
    update(2, 1, 2, origin="GON", dep_delay=30.0),
]
LATE_UPDATES = [
    update(3, 1, 1, dep_delay=70.0),
    update(0, 2, 2, origin=" gon", diverted=1),
    update(4, 2, 3, origin="MOV", month=4),
    update(5, 2, None, fl_date=None),
]


@pytest.fixture
def flights(spark, tmp_path):
    """Return the path of a table containing the cleaned ``BASE_FLIGHTS``."""
    raw_path = write_parquet(tmp_path / "raw.parquet", RAW_FLIGHT_SCHEMA, BASE_FLIGHTS)
    corrections.store_flights(spark, raw_path, str(tmp_path / "flights"), period="day")
    return str(tmp_path / "flights")


@pytest.fixture
def merge(spark, tmp_path, flights):
    """Return a function that merges a batch of updates into the flights table."""
    batch_ids = count()

    def merge_batch(updates):
        batch_path = write_parquet(
            tmp_path / f"{next(batch_ids)}.parquet", FLIGHT_UPDATE_SCHEMA, updates
        )
        return corrections.merge_updates(
            spark, batch_path, flights, str(tmp_path / "rejected")
        )

    return merge_batch


@pytest.mark.parametrize(
    "batches",
    [(EARLY_UPDATES, LATE_UPDATES), (LATE_UPDATES, EARLY_UPDATES + LATE_UPDATES[:1])],
)
def test_merge_is_independent_of_update_order_and_batching(
    spark, tmp_path, flights, merge, batches
):
    merge(batches[0])
    assert_same_rows(
        merge(batches[1]).select(
            "op_carrier_fl_num", "month", "dep_delay", "update_id"
        ),
        [(1, 3, 70.0, 3), (3, 4, 5.0, 4), (4, 9, 5.0, None), (None, 3, 5.0, 5)],
    )
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert_same_rows(rejected.select("reject_reason", "origin"), [("diverted", " gon")])
    assert read_table(spark, flights).filter("origin = 'GON'").isEmpty()


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, flights, merge, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(snapshots, "create_control_file", raise_interrupt)
        merge(EARLY_UPDATES)
    exported = corrections.export_flights(spark, flights, str(tmp_path / "export"))
    assert_same_rows(exported.select("dep_delay"), 4 * [(5.0,)])
    assert merge(EARLY_UPDATES).filter("dep_delay > 5").count() == 2


def test_refresh_rewrites_only_changed_months_and_is_idempotent(
    spark, tmp_path, flights, merge
):
    report = SnapshotTable(spark, str(tmp_path / "report"))
    old_files = corrections.refresh_airport_report(
        spark, flights, report.root
    ).inputFiles()
    merge(EARLY_UPDATES)
    current_flights = merge(LATE_UPDATES)
    refreshed = corrections.refresh_airport_report(spark, flights, report.root)
    assert_same_rows(refreshed, airport_report(current_flights))
    [unchanged_file] = set(old_files) & set(refreshed.inputFiles())
    assert "table_part=9" in unchanged_file

    version = report.version()
    merge(LATE_UPDATES)
    corrections.refresh_airport_report(spark, flights, report.root)
    assert report.version() == version


def test_single_update_rewrites_one_bucket_and_refresh_reads_only_its_airport_month(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_raw_flight(
            number, origin=f"AA{letter}", fl_date=date(2024, month, 1), month=month
        )
        for number in range(3)
        for letter in "ABCDEF"
        for month in (3, 4, 5)
    ] + [make_raw_flight(9, fl_date=date(2024, 5, 1), month=3, dep_delay=9.0)]
    table = SnapshotTable(spark, str(tmp_path / "flights"))
    report_path = str(tmp_path / "report")
    raw_path = write_parquet(tmp_path / "raw.parquet", RAW_FLIGHT_SCHEMA, rows)
    corrections.store_flights(spark, raw_path, table.root)
    corrections.refresh_airport_report(spark, table.root, report_path)

    updates = [update(1, 1, fl_date=date(2024, 3, 1), dep_delay=30.0)]
    batch_path = write_parquet(tmp_path / "u.parquet", FLIGHT_UPDATE_SCHEMA, updates)
    expected = airport_report(corrections.merge_updates(spark, batch_path, table.root))
    folders_before, folders_after = (
        table.snapshot(version).folders.items() for version in (1, 2)
    )
    assert len(folders_before) > 9 and len(folders_after - folders_before) == 1

    scanned_folders = []
    original_read_folders = SnapshotTable._read_folders

    def spy_read_folders(self, snapshot, folders):
        scanned_folders.extend(folders if self.root == table.root else [])
        return original_read_folders(self, snapshot, folders)

    monkeypatch.setattr(SnapshotTable, "_read_folders", spy_read_folders)
    assert_same_rows(
        corrections.refresh_airport_report(spark, table.root, report_path), expected
    )
    assert len(scanned_folders) == 2


def test_high_bucket_count_spreads_hot_airport_across_partitions(spark):
    flights = create_df(
        spark, RAW_FLIGHT_SCHEMA, [make_raw_flight(number) for number in range(500)]
    )
    assert (
        flights.selectExpr(flight_partition_expr("month", buckets=160))
        .distinct()
        .count()
        == 10
    )


def test_run_upsert_rewrites_only_its_day_partition_and_is_idempotent(spark, tmp_path):
    run_ids = [f"2025060{day}-000000-local" for day in range(1, 5)]
    records_path = write_parquet(
        tmp_path / "records.parquet", RUN_RECORD_SCHEMA, map(run, run_ids)
    )
    run_files = [
        {
            "run_id": run_ids[0],
            "file_name": "record.json",
            "content": '{"status": "failed"}',
        }
    ]
    files_path = write_parquet(tmp_path / "files.parquet", RUN_FILE_SCHEMA, run_files)
    table = SnapshotTable(spark, str(tmp_path / "history"))
    for _ in range(2):
        merged = history.merge_run_files(spark, files_path, table.root, records_path)
        assert_same_rows(merged.select("action"), [("replaced",), *[("kept",)] * 3])
    assert table.version() == 2
    assert (
        len(table.snapshot(2).folders.items() - table.snapshot(1).folders.items()) == 1
    )


def test_update_impact_is_counted_per_column(spark):
    raw = create_df(spark, RAW_FLIGHT_SCHEMA, BASE_FLIGHTS)
    updates = create_df(spark, FLIGHT_UPDATE_SCHEMA, EARLY_UPDATES + LATE_UPDATES)
    changed = [("changed", "dep_delay", 1), ("changed", "month", 1)]
    expected = [("added", None, 1), ("removed", None, 1), *changed]
    assert_same_rows(summarize_update_impact(raw, updates), expected)


def test_flight_history_has_one_version_per_change_and_gap_while_rejected(
    spark, tmp_path
):
    updates = [
        update(1, 1),
        update(3, 2, dep_delay=20.0),
        update(2, 2, dep_delay=99.0),
        *[update(4, 3, diverted=1)] * 2,
        update(5, 4, month=0),
        update(6, 5, dep_delay=20.0, origin="aaa "),
    ]
    raw_path = write_parquet(
        tmp_path / "raw.parquet", RAW_FLIGHT_SCHEMA, BASE_FLIGHTS[:1]
    )
    updates_path = write_parquet(
        tmp_path / "feed.parquet", FLIGHT_UPDATE_SCHEMA, updates
    )
    table_path = str(tmp_path / "versions")
    timestamps = [datetime(2024, 4, 1, hour) for hour in range(6)]
    corrections.store_flight_history(spark, raw_path, updates_path, table_path)
    versions = corrections.store_flight_history(
        spark, raw_path, updates_path, table_path
    )
    assert_same_rows(
        versions.select("version", "valid_from", "valid_to", "update_id", "dep_delay"),
        [
            (1, None, timestamps[2], None, 5.0),
            (2, timestamps[2], timestamps[3], 3, 20.0),
            (3, timestamps[5], None, 6, 20.0),
        ],
    )
    for hour, expected_delays in {1: [(5.0,)], 2: [(20.0,)], 3: []}.items():
        flights_as_of = corrections.export_flights_as_of(
            spark, table_path, str(tmp_path / "then"), timestamps[hour]
        )
        assert_same_rows(flights_as_of.select("dep_delay"), expected_delays)


def test_report_is_rebuilt_after_flights_table_is_overwritten(spark, tmp_path, flights):
    corrections.refresh_airport_report(spark, flights, str(tmp_path / "report"))
    new_raw_path = write_parquet(
        tmp_path / "other.parquet", RAW_FLIGHT_SCHEMA, [make_raw_flight(origin="NEW")]
    )
    corrections.store_flights(spark, new_raw_path, flights)
    refreshed = corrections.refresh_airport_report(
        spark, flights, str(tmp_path / "report")
    )
    assert_same_rows(refreshed.select("origin"), [("NEW",)])


def test_resumed_backfill_keeps_completed_months_and_rewrites_incomplete_month(
    spark, tmp_path
):
    rows = [make_raw_flight(month, month=month) for month in (2, 6, 7, 11)] + [
        make_raw_flight(2, month=7)
    ]
    raw_path = write_parquet(tmp_path / "raw.parquet", RAW_FLIGHT_SCHEMA, rows)
    table = MonthlyTable(spark, str(tmp_path / "table"))
    backfill(spark, raw_path, table.root, through_month=6)
    committed_files = set(table.read().inputFiles())
    table.write_month(7)
    assert_same_rows(table.read().select("month"), [(2,), (6,)])

    Path(raw_path).unlink()
    summary = backfill(spark, raw_path, table.root).select(
        "month", "attempt", "flights"
    )
    assert_same_rows(summary, [(2, 1, 1), (6, 1, 1), (7, 2, 1), (11, 2, 1)])
    assert committed_files < set(table.read().inputFiles())
    assert_same_rows(
        table.read(), clean_flights(create_df(spark, RAW_FLIGHT_SCHEMA, rows))
    )
    with pytest.raises(CheckFailed, match="is loaded from"):
        backfill(spark, "other flights", table.root)
