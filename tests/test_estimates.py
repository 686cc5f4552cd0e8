"""Tests that compare sketches and samples with exact results and evaluate models on held-out flights."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from flightmill.jobs.learning import predict_delays, train_delay_model
from flightmill.plans import estimates, models
from flightmill.queries import insights, preparation
from flightmill.queries.tables import load, table_path
from flightmill.schemas import CLEAN_FLIGHT_SCHEMA, RAW_FLIGHT_SCHEMA
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.rows import make_clean_flight, create_df, make_raw_flight


def collect_numpy_columns(df, *columns):
    table = df.select(*columns).toArrow()
    return [table[column].to_numpy() for column in columns]


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(5)
    delays_by_origin = {
        "BIG": [float(round(rng.expovariate(0.002))) for _ in range(30_000)],
        "ONE": [4.0],
    }
    rows = [
        make_clean_flight(origin=origin, arr_delay=delay)
        for origin, values in delays_by_origin.items()
        for delay in values
    ]
    flights_df = create_df(
        spark,
        CLEAN_FLIGHT_SCHEMA,
        [*rows, make_clean_flight(origin="NIL", arr_delay=None)],
    )
    result = estimates.estimate_delay_percentiles(flights_df).collect()
    assert {row.origin: row.delays for row in result} == {"BIG": 30_000, "ONE": 1}
    for row in result:
        values = np.array(delays_by_origin[row.origin])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.001
            assert (values <= estimate).mean() >= quantile - 0.001


def test_distinct_counts_normalize_codes_and_distinguish_null_positions(spark):
    rows = [
        make_raw_flight(n, op_unique_carrier=code)
        for n in range(20_000)
        for code in ("T1", " t1")
    ]
    routes = [("AAA", None), (None, "AAA"), (None, None), (None, None)]
    rows += [
        make_raw_flight(op_unique_carrier=None, origin=origin, dest=dest)
        for origin, dest in routes
    ]
    result = estimates.estimate_distinct_flights(
        create_df(spark, RAW_FLIGHT_SCHEMA, rows)
    ).collect()
    assert {carrier: counts for carrier, *counts in result} == {
        "T1": [40_000, pytest.approx(20_000, rel=0.02), 1],
        None: [4, 3, 3],
    }


def test_carrier_estimates_come_from_the_published_sample(spark, awkward_dir):
    samples_df = preparation.nested_samples(spark, awkward_dir)
    sample_counters = [
        Counter(
            collect_sorted_rows(
                samples_df.filter(col("percent") == percent).drop("percent")
            )
        )
        for percent in (1, 20, 50, 70)
    ]
    full_counter = Counter(
        collect_sorted_rows(load(spark, awkward_dir, "flights_clean"))
    )
    assert all(
        smaller < larger
        for smaller, larger in zip(
            sample_counters, [*sample_counters[1:], full_counter]
        )
    )

    expected_df = (
        samples_df.filter(col("percent") == 20)
        .groupBy("op_unique_carrier")
        .agg(5 * count("*"), avg("arr_delay"), avg("cancelled"))
    )
    assert_same_rows(
        insights.sampled_carrier_estimates(spark, awkward_dir), expected_df
    )


def test_published_row_counts_are_proportional_to_clean_flight_count(
    spark, awkward_dir
):
    published = preparation.publish_datasets(spark, awkward_dir).collect()
    clean_count = preparation.prepare_flights(spark, awkward_dir).count()
    assert Counter(row.kind for row in published) == {
        "full": 1,
        "sample": 4,
        "replica": 2,
    }
    for row in published:
        fraction = row.percent / 100
        stddev = (
            (clean_count * fraction * (1 - fraction)) ** 0.5
            if row.kind == "sample"
            else 0
        )
        assert abs(row.row_count - clean_count * fraction) <= 4 * stddev


def test_late_departure_model_meets_auc_and_calibration_thresholds_on_held_out_flights(
    spark, medium_dir
):
    predictions_df = insights.predict_late_departure(spark, medium_dir)
    is_late, probabilities = collect_numpy_columns(
        predictions_df, "late", "late_probability"
    )
    auc = (probabilities[is_late][:, None] > probabilities[~is_late][None, :]).mean()
    assert auc > 0.65
    metrics = models.LateDepartureModel().scores(predictions_df)
    assert metrics == {"area_under_roc": pytest.approx(auc, abs=0.005)}
    assert abs(probabilities.mean() - is_late.mean()) < 0.06


def test_arrival_model_beats_constant_offset_baseline_on_held_out_flights(
    spark, medium_dir, tmp_path
):
    raw_path = table_path(medium_dir, "flights_raw")
    model_path = str(tmp_path / "model")
    predictions_df = train_delay_model(
        spark, raw_path, str(tmp_path / "out"), "arrival-delay", model_path
    )
    dep_delays, arr_delays, predicted = collect_numpy_columns(
        predictions_df, "dep_delay", "arr_delay", "predicted_arr_delay"
    )
    baseline = dep_delays + np.median(arr_delays - dep_delays)
    assert (
        np.abs(predicted - arr_delays).mean()
        < 0.9 * np.abs(baseline - arr_delays).mean()
    )

    departed_df = create_df(
        spark, RAW_FLIGHT_SCHEMA, [make_raw_flight(dep_delay=100.0, origin=None)]
    )
    departed_df.drop("arr_delay", "cancelled").write.parquet(str(tmp_path / "new"))
    scored_df = predict_delays(
        spark, f"{tmp_path}/new", f"{tmp_path}/scored", "arrival-delay", model_path
    )
    assert scored_df.first().predicted_arr_delay == pytest.approx(100, abs=30)


@pytest.mark.parametrize(
    "model", [models.LateDepartureModel(), models.ArrivalDelayModel()], ids=type
)
def test_training_runs_until_loss_converges(spark, small_dir, model):
    fitted_model = model.fit(
        models.get_operated_flights(load(spark, small_dir, "flights_raw"))
    )
    losses = fitted_model.stages[-1].summary.objectiveHistory
    assert losses[-2] - losses[-1] < 10 * models.TOLERANCE * losses[-1]


def test_arrival_model_learns_large_in_flight_delays(spark):
    rows = [
        make_raw_flight(flight_number, arr_delay=204.0 + flight_number % 3)
        for flight_number in range(200)
    ]
    rows.append(make_raw_flight(fl_date=date(2024, 12, 1)))
    flights_df = models.get_operated_flights(create_df(spark, RAW_FLIGHT_SCHEMA, rows))
    _, predictions_df = models.ArrivalDelayModel().backtest(flights_df)
    assert predictions_df.first().predicted_arr_delay == pytest.approx(205, abs=1)


def test_held_out_labels_do_not_leak_into_predictions(spark):
    train_rows = [
        make_raw_flight(n, crs_dep_time=100 * (n % 24), dep_delay=n % 24.0)
        for n in range(96)
    ]
    unseen_features = {
        "op_unique_carrier": "NEW",
        "origin": "ZZZ",
        "crs_dep_time": None,
    }

    def predict_with_delay(delay):
        test_overrides = {"fl_date": date(2024, 10, 1), "dep_delay": delay}
        rows = [
            *train_rows,
            make_raw_flight(1, **test_overrides),
            make_raw_flight(None, **test_overrides, **unseen_features),
        ]
        flights_df = models.get_operated_flights(
            create_df(spark, RAW_FLIGHT_SCHEMA, rows)
        )
        return models.LateDepartureModel().backtest(flights_df)[1].drop("late")

    on_time_predictions_df = predict_with_delay(0.0)
    assert (
        on_time_predictions_df.filter(col("late_probability").between(0, 1)).count()
        == 2
    )
    assert_same_rows(predict_with_delay(500.0), on_time_predictions_df)


def test_arrival_model_is_robust_to_outliers(spark):
    rows = [
        make_raw_flight(flight_number, arr_delay=2.0 + flight_number % 3)
        for flight_number in range(200)
    ]
    rows += [
        make_raw_flight(-1, arr_delay=9e6, dest="CCC"),
        make_raw_flight(fl_date=date(2024, 12, 1)),
    ]
    flights_df = models.get_operated_flights(create_df(spark, RAW_FLIGHT_SCHEMA, rows))
    _, predictions_df = models.ArrivalDelayModel().backtest(flights_df)
    assert predictions_df.first().predicted_arr_delay == pytest.approx(3, abs=1)


def test_arrival_model_falls_back_to_departure_delay_without_training_data(spark):
    raw_df = create_df(
        spark,
        RAW_FLIGHT_SCHEMA,
        [make_raw_flight(fl_date=date(2024, 12, 1), distance=None)],
    )
    fitted_model, predictions_df = models.ArrivalDelayModel().backtest(
        models.get_operated_flights(raw_df)
    )
    assert fitted_model is None
    assert predictions_df.first().predicted_arr_delay == 5.0


def test_airports_with_similar_profiles_share_a_cluster(spark):
    profiles = {
        "A": {},
        "B": {"dep_delay": 30.0},
        "C": {"dep_delay": 90.0},
        "D": {"cancelled": 1},
    }
    rows = [
        make_clean_flight(
            origin=f"{profile}{airport_index}",
            **(overrides if flight_index > airport_index else {"dep_delay": None}),
        )
        for profile, overrides in profiles.items()
        for airport_index in range(3)
        for flight_index in range(50)
    ]
    flights_df = create_df(
        spark, CLEAN_FLIGHT_SCHEMA, rows + 49 * [make_clean_flight(origin="small")]
    )
    result = models.cluster_airports(
        models.build_airport_profiles(flights_df)
    ).collect()
    assert len(result) == 12
    assert len({(row.origin[0], row.cluster_id) for row in result}) == 4
    assert {row.cluster_id for row in result} == {0, 1, 2, 3}
