"""Tests for streaming jobs, including out-of-order input, batch replay and checkpoint recovery."""

import random
import re
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, when

from flightmill.plans import cleaning
from flightmill.queries.definitions import render_definition
from flightmill.queries.tables import load
from flightmill.schemas import (
    CLEAN_FLIGHT_SCHEMA,
    FLIGHT_KEY,
    FLIGHT_UPDATE_SCHEMA,
    INT,
    LOG_LINE_SCHEMA,
    build_schema,
)
from flightmill.session import (
    SHUFFLE_PARTITIONS_SETTING,
    get_fixed_core_count,
    get_shuffle_partitions,
)
from flightmill.streaming import flights, progress, reports
from flightmill.streaming.repeats import deduplicate_stream
from flightmill.streaming.running import (
    CHECKPOINT_FOLDER,
    ROCKSDB_STATE_STORE_CONF,
    FileStreamSource,
    build_append_writer,
)
from tests.awkward_rows import HEADER
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.rows import (
    make_clean_flight,
    create_df,
    make_numbered_lines,
    update,
    write_files,
    write_parquet,
)


def run_stream_with_restart(run_stream, source: Path, input_dir: Path, output_dirs):
    """Stream a table in two shuffled halves, deleting commits in between to force a replay."""
    table = pq.read_table(source)
    indices = random.Random(3).sample(range(table.num_rows), table.num_rows)
    input_dir.mkdir()
    pq.write_table(table.take(indices[::2]), input_dir / "first.parquet")
    run_stream()
    for output_dir in output_dirs:
        for commit in Path(output_dir, CHECKPOINT_FOLDER, "commits").iterdir():
            commit.unlink()
    pq.write_table(table.take(indices[1::2]), input_dir / "second.parquet")
    return run_stream()


def count_files_per_partition(df) -> list[int]:
    """Return the number of files in each partition of a stored table."""
    return list(Counter(Path(file).parent for file in df.inputFiles()).values())


def count_state_partitions_per_operator(output_dir: str) -> list[int]:
    """Return the number of state store partitions for each stateful operator in a stream."""
    operator_dirs = Path(output_dir, CHECKPOINT_FOLDER, "state").iterdir()
    return [len(list(operator_dir.glob("[0-9]*"))) for operator_dir in operator_dirs]


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (reports.stream_carrier_report, "flights_clean", "carrier_airport_report"),
        (reports.stream_airport_report, "flights_clean", "airport_month_report"),
        (flights.stream_feed_quality, "flight_updates", "stream_feed_quality"),
        (flights.stream_flight_states, "flight_updates", "stream_latest_flight_state"),
        (progress.stream_run_progress, "event_log_lines", "stream_run_progress"),
    ],
)
def test_resumed_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, job, table, query
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "table")
    source = Path(awkward_dir, f"{table}.parquet")
    result_df = run_stream_with_restart(
        lambda: job(spark, str(input_dir), output_dir), source, input_dir, [output_dir]
    )
    assert_matches_sql(result_df, render_definition(query), awkward_dir)


def test_resumed_cleaning_keeps_one_valid_row_per_flight(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dirs = [str(tmp_path / "clean"), str(tmp_path / "quarantine")]
    accepted_df = run_stream_with_restart(
        lambda: flights.stream_clean_flights(spark, str(input_dir), *output_dirs),
        Path(awkward_dir, "flights_raw.parquet"),
        input_dir,
        output_dirs,
    )
    raw_df = load(spark, awkward_dir, "flights_raw")
    valid_df = cleaning.label(cleaning.get_valid_flights(raw_df)).select(
        *accepted_df.columns
    )
    assert_same_rows(
        accepted_df.select(*FLIGHT_KEY), valid_df.select(*FLIGHT_KEY).distinct()
    )
    assert accepted_df.exceptAll(valid_df).isEmpty()
    assert_same_rows(
        spark.read.parquet(output_dirs[1]), cleaning.get_rejected_flights(raw_df)
    )


def test_run_progress_writes_one_file_per_partition(spark, tmp_path):
    # Run IDs and events are synthetic.
    run_ids = [
        f"2025060{day}-{number:06}-local" for day in (1, 2, 3) for number in range(40)
    ]
    start_events = ['{"Event":"SparkListenerJobStart","Job ID":0}']
    lines = [
        line
        for run_id in run_ids
        for line in make_numbered_lines(start_events, run_id=run_id)
    ]
    input_path = write_parquet(tmp_path / "lines.parquet", LOG_LINE_SCHEMA, lines)
    progress_df = progress.stream_run_progress(
        spark, input_path, str(tmp_path / "table")
    )
    assert_same_rows(
        progress_df, [(run_id, 1, 1, 0, 0, 0, False) for run_id in run_ids]
    )
    assert count_files_per_partition(progress_df) == [1] * 6


def test_flight_states_have_one_file_per_partition_after_each_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "table")
    for batch_id, days in enumerate([(1, 2), (2, 3)]):
        keys = [(date(2024, 3, day), number) for day in days for number in range(40)]
        updates = [
            update(100 * batch_id + index, batch_id, number, fl_date=day)
            for index, (day, number) in enumerate(keys)
        ]
        write_parquet(input_dir / f"{batch_id}.parquet", FLIGHT_UPDATE_SCHEMA, updates)
        states_df = flights.stream_flight_states(spark, str(input_dir), output_dir)
        assert count_files_per_partition(states_df) == [1] * max(days)
    version_counts_df = states_df.groupBy(
        F.day("fl_date"), hour("sent_at"), "versions"
    ).count()
    assert_same_rows(version_counts_df, [(1, 0, 1, 40), (2, 1, 2, 40), (3, 1, 1, 40)])


def test_skewed_flight_state_partition_is_split_across_tasks(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    updates = [update(number, 1, number) for number in range(10_000)]
    input_path = write_parquet(
        tmp_path / "updates.parquet", FLIGHT_UPDATE_SCHEMA, updates
    )
    states_df = flights.stream_flight_states(spark, input_path, str(tmp_path / "table"))
    (file_count,) = count_files_per_partition(states_df)
    assert file_count > 1 and states_df.count() == len(updates)


def test_high_shuffle_partition_count_does_not_add_state_stores(
    spark, configure, stored_plans, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    output_dir = str(tmp_path / "table")
    configure(SHUFFLE_PARTITIONS_SETTING, 3 * cores)
    updates = [update(number, number, number % 20) for number in range(60)]
    input_path = write_parquet(
        tmp_path / "updates.parquet", FLIGHT_UPDATE_SCHEMA, updates
    )
    states_df = flights.stream_flight_states(spark, input_path, output_dir)
    assert_same_rows(
        states_df.select("update_id", "versions"),
        [(update_id, 3) for update_id in range(40, 60)],
    )
    assert count_state_partitions_per_operator(output_dir) == [cores, cores]
    assert get_shuffle_partitions(spark) == 3 * cores
    (write_plan,) = stored_plans["write"]
    assert re.search(rf"hashpartitioning\(table_part#\w+, {3 * cores}\)", write_plan)


def test_resumed_stream_keeps_initial_state_partition_count(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "table")
    num_partitions = spark.sparkContext.defaultParallelism + 3
    newer_updates = [update(number, 2, number) for number in range(40)]
    older_updates = [update(100 + number, 1, number) for number in range(40)]
    write_parquet(input_dir / "first.parquet", FLIGHT_UPDATE_SCHEMA, newer_updates)
    flights.stream_flight_states(
        spark,
        str(input_dir),
        output_dir,
        FileStreamSource(state_partitions=num_partitions),
    )
    write_parquet(
        input_dir / "second.parquet",
        FLIGHT_UPDATE_SCHEMA,
        newer_updates + older_updates,
    )
    states_df = flights.stream_flight_states(spark, str(input_dir), output_dir)
    assert_same_rows(
        states_df.select("update_id", "versions"),
        [(update_id, 2) for update_id in range(40)],
    )
    assert count_state_partitions_per_operator(output_dir) == [
        num_partitions,
        num_partitions,
    ]


@pytest.mark.parametrize(
    ("master", "present", "settings", "cores"),
    [
        ("local[2]", 2, {"spark.executor.instances": "9"}, 2),
        ("yarn", 12, {}, 12),
        ("yarn", 4, {"spark.executor.instances": "9", "spark.executor.cores": "4"}, 36),
        ("yarn", 12, {"spark.dynamicAllocation.enabled": "true"}, None),
        ("spark://host:7077", 4, {"spark.cores.max": "48"}, 48),
        ("spark://host:7077", 2, {}, None),
    ],
)
def test_fixed_core_count_includes_pending_executors(master, present, settings, cores):
    # The cluster configurations are synthetic.
    context = SimpleNamespace(
        master=master, defaultParallelism=present, getConf=lambda: settings
    )
    assert get_fixed_core_count(SimpleNamespace(sparkContext=context)) == cores


def test_top_causes_are_ranked_across_all_batches(spark, tmp_path):
    def make_csv_batch(causes):
        return "\n".join(
            [HEADER, *(f"1.0,T1,AAA,BBB,20,20,0,,{cause}" for cause in causes)]
        )

    input_dir = write_files(
        tmp_path / "in",
        {"1": make_csv_batch("AAABBBCCCXX"), "2": make_csv_batch("DDDEEEFFFXX")},
    )
    source = FileStreamSource("csv", files_per_batch=1)
    report_df = reports.stream_airport_report(
        spark, input_dir, str(tmp_path / "table"), source
    )
    assert_same_rows(
        report_df.select("month", "medium_flights", "top_causes"), [(1, 22, "X|A|B")]
    )


def test_stream_reads_partition_columns_from_paths(spark, tmp_path):
    clean_df = create_df(
        spark,
        CLEAN_FLIGHT_SCHEMA,
        [make_clean_flight(month=month) for month in (2, 11)],
    )
    clean_df.write.partitionBy("month").parquet(f"{tmp_path}/inbox")
    report_df = reports.stream_carrier_report(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/table"
    )
    assert report_df.first().active_months == "2|11"


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    report_df = reports.stream_carrier_report(
        spark, f"{tmp_path}/inbox/", f"{tmp_path}/table"
    )
    assert report_df.isEmpty() and "active_months" in report_df.columns


def test_deduplication_treats_null_keys_as_equal_and_keeps_rows_intact(spark):
    key = when(col("id") % 3 > 0, col("id") % 100)
    input_df = spark.range(0, 25_000, 1, 2).withColumn("key", key)
    deduplicated_df = deduplicate_stream(input_df, ["key"])
    assert_same_rows(deduplicated_df.select("key"), input_df.select("key").distinct())
    assert set(collect_sorted_rows(deduplicated_df)) <= set(
        collect_sorted_rows(input_df)
    )


def test_failed_stream_stops_other_queries_and_restores_config(spark, tmp_path):
    source = FileStreamSource("csv", interval="1 second")
    input_dir = write_files(tmp_path / "in", {"1": "month\n0\n"})
    months_df = source.read(spark, input_dir, build_schema(month=INT))
    healthy_writer = build_append_writer(months_df, str(tmp_path / "sound"))
    failing_writer = build_append_writer(
        months_df.selectExpr("1 / month AS share"), str(tmp_path / "failing")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        source.run(spark, healthy_writer, failing_writer, large_state=True)
    assert not spark.streams.active
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONF] == [
        None
    ] * len(ROCKSDB_STATE_STORE_CONF)
