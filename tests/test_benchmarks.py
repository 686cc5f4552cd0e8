"""Tests for benchmark tables and run statistics, using hand-computed expected values."""

from datetime import datetime

from flightmill.functions.arithmetic import BYTES_PER_MIB as MIB
from flightmill.plans import benchmarks, run_history, run_statistics
from flightmill.schemas import IMPORTED_TIMING_SCHEMA, RUN_RECORD_SCHEMA
from tests.comparing import assert_same_rows
from tests.rows import create_df, run


def make_timed_run(day: int, seconds: float, **overrides):
    """Build a run record with the given wall time, started on ``day`` of June 2025."""
    started_at = datetime(2025, 6, day)
    return run(
        f"{day}-{seconds}-{overrides}",
        started_at=started_at,
        wall_seconds=seconds,
        **overrides,
    )


def compute_benchmark_results(spark, runs, timings=()):
    eligible_df = benchmarks.filter_eligible_runs(
        create_df(spark, RUN_RECORD_SCHEMA, runs), datetime(2025, 6, 2)
    )
    return benchmarks.aggregate_results(
        eligible_df, create_df(spark, IMPORTED_TIMING_SCHEMA, timings)
    )


def test_publishes_only_successful_runs_from_latest_eligible_batch(spark):
    included_runs = [
        make_timed_run(2, 10.0, engine_seconds=4.0),
        make_timed_run(5, 30.0, engine_seconds=26.0),
    ]
    excluded_runs = [
        make_timed_run(1, 99.0),
        make_timed_run(4, 99.0, batch_id="earlier"),
        make_timed_run(6, 99.0, batch_id="failed", status="failed"),
        make_timed_run(7, 99.0, batch_id="esperimento-x"),
        make_timed_run(8, 99.0, dataset="flights_scratch"),
    ]
    columns = [
        "imported",
        "repetitions",
        "wall_seconds",
        "overhead_seconds",
        "overhead_percent",
    ]
    results_df = compute_benchmark_results(
        spark, included_runs + excluded_runs, [make_timed_run(1, 7.0)]
    ).select(*columns)
    assert_same_rows(
        results_df, [(False, 2, 20.0, 5.0, 25.0), (True, 1, 7.0, None, None)]
    )

    latest_batch_df = benchmarks.get_latest_batch_runs(
        create_df(spark, RUN_RECORD_SCHEMA, [*included_runs, excluded_runs[1]])
    )
    assert_same_rows(latest_batch_df.select("wall_seconds"), [(10.0,), (30.0,)])


def test_timing_pivot_and_ratios_prefer_measured_times_and_skip_zeros(spark):
    full_dataset = {"dataset": "flights_cleaned"}
    runs = [
        make_timed_run(3, 2.0),
        make_timed_run(3, 10.0, **full_dataset),
        make_timed_run(3, 35.0, dataset="flights_x5"),
    ]
    runs.append(make_timed_run(3, 25.0, env="yarn", **full_dataset))
    results_df = compute_benchmark_results(
        spark,
        runs,
        [
            make_timed_run(1, 99.0, **full_dataset),
            make_timed_run(1, 0.0, env="aws", **full_dataset),
        ],
    )
    assert_same_rows(
        benchmarks.pivot_timings_by_dataset(results_df).filter("env = 'local'"),
        [("local", "job_1", "spark-sql", 2.0, None, None, None, 10.0, None, 35.0)],
    )
    assert_same_rows(
        benchmarks.compute_environment_ratios(results_df),
        [("job_1", "spark-sql", 10.0, 25.0, 0.0, 2.5, None)],
    )
    assert_same_rows(
        benchmarks.compute_scaling_ratios(results_df).drop("tool", "job"),
        [("local", 5.0, 3.5), ("yarn", None, None), ("aws", None, None)],
    )


def test_layout_comparison_requires_runs_on_both_layouts(spark):
    wide_layout = {"batch_id": benchmarks.LAYOUT_EXPERIMENT, "input_bytes": 200}
    narrow_layout = {**wide_layout, "dataset": "flights_1-8c", "input_bytes": 170}
    runs = [
        make_timed_run(1, seconds, **wide_layout) for seconds in (8.0, 10.0, 12.0)
    ] + [make_timed_run(1, 9.0, **narrow_layout)]
    runs += [
        make_timed_run(1, 20.0, tool="hive", **wide_layout),
        make_timed_run(1, 26.0, tool="hive", **narrow_layout),
    ]
    runs.append(make_timed_run(1, 50.0, tool="spark-core", **wide_layout))
    columns = [
        "tool",
        "full_wall_std",
        "wall_change",
        "size_change",
        "dataset_mean_change",
    ]
    assert_same_rows(
        benchmarks.compare_layouts(create_df(spark, RUN_RECORD_SCHEMA, runs)).select(
            *columns
        ),
        [("spark-sql", 2.0, -10.0, -15.0, 10.0), ("hive", None, 30.0, -15.0, 10.0)],
    )


def test_computes_stats_per_configuration_and_filters_to_largest_dataset(spark):
    runs = [
        make_timed_run(1, seconds, engine_seconds=1.0, input_bytes=12 * MIB)
        for seconds in (2.0, 4.0, 6.0)
    ]
    runs += [
        make_timed_run(1, 99.0, status="failed"),
        make_timed_run(1, 8.0, dataset="flights_x2"),
    ]
    stats_df = run_statistics.compute_configuration_stats(
        create_df(spark, RUN_RECORD_SCHEMA, runs)
    )
    assert_same_rows(
        stats_df.drop("env", "tool", "job", "dataset"),
        [
            (1, 3, 4.0, 2.0, 2.0, 6.0, 1.0, 3.0, 12.0, 3.0),
            (200, 1, 8.0, 0.0, 8.0, 8.0, None, None, None, None),
        ],
    )
    assert_same_rows(
        run_statistics.filter_to_largest_dataset(stats_df).select("dataset"),
        [("flights_x2",)],
    )


def test_io_volume_uses_hdfs_reads_for_hive_and_shuffle_writes_for_spark(spark):
    shared_metrics = {"input_bytes": MIB, "hdfs_read_bytes": 6 * MIB}
    runs = [
        make_timed_run(1, 1.0, shuffle_write_bytes=size_mib * MIB, **shared_metrics)
        for size_mib in (1.0, 2.0)
    ]
    runs += [
        make_timed_run(1, 1.0, **shared_metrics),
        make_timed_run(1, 1.0, tool="hive", shuffle_write_bytes=9.0, **shared_metrics),
    ]
    io_volume_df = run_statistics.compute_io_volume(
        create_df(spark, RUN_RECORD_SCHEMA, runs)
    )
    expected = [("spark-sql", 2, 1.5), ("hive", 1, 6.0)]
    assert_same_rows(io_volume_df.select("tool", "runs", "moved_mib"), expected)


def test_commits_are_ordered_by_their_first_run(spark):
    history = [
        (1, 8.0, "z"),
        (9, 12.0, "z"),
        (2, 15.0, "a"),
        (3, 12.0, "m"),
        (4, 99.0, None),
    ]
    runs_df = create_df(
        spark,
        RUN_RECORD_SCHEMA,
        [make_timed_run(*row[:2], git_commit=row[2]) for row in history],
    )
    changes_df = run_statistics.compare_consecutive_commits(runs_df)
    assert_same_rows(
        changes_df.select("git_commit", "previous_commit", "change_percent"),
        [("z", None, None), ("a", "z", 50.0), ("m", "a", -20.0)],
    )


def test_run_time_model_fits_least_squares_line(spark):
    runs = [
        make_timed_run(1, seconds, input_bytes=size_mib * MIB)
        for size_mib, seconds in ((0, 1.0), (1, 5.0), (2, 3.0))
    ]
    runs += [make_timed_run(day, 1.0, tool="hive", input_bytes=MIB) for day in (1, 2)]
    model_df = run_statistics.run_time_model(
        create_df(spark, RUN_RECORD_SCHEMA, runs), forecast_mib=10
    )
    assert_same_rows(
        model_df, [("local", "spark-sql", "job_1", 3, 2.0, 1.0, 0.25, 12.0)]
    )


def test_get_latest_runs_without_keys_returns_latest_run_overall(spark):
    runs = [run("a"), run("b", tool="hive"), run("c", started_at=datetime(2025, 1, 1))]
    latest_df = run_history.get_latest_runs(
        create_df(spark, RUN_RECORD_SCHEMA, runs), keys=[]
    )
    assert_same_rows(latest_df.select("run_id"), [("b",)])
