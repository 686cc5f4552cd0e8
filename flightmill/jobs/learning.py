"""Jobs that train delay models and apply them to new flights."""

import logging
from datetime import date
from typing import Literal

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flightmill.errors import CheckFailed
from flightmill.plans import cleaning, models
from flightmill.schemas import RAW_FLIGHT_SCHEMA
from flightmill.sources.sinks import write_table
from flightmill.sources.tables import read_table

log = logging.getLogger(__name__)

Target = Literal["late-departure", "arrival-delay"]
MODELS = {
    "late-departure": models.LateDepartureModel(),
    "arrival-delay": models.ArrivalDelayModel(),
}


def train_delay_model(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    target: Target,
    model_path: str,
    first_test_day: date = models.TEST_START_DATE,
) -> DataFrame:
    """Train and save a model on flights before ``first_test_day``; write test set predictions."""
    flights = models.get_operated_flights(
        read_table(spark, input_path, RAW_FLIGHT_SCHEMA)
    )
    model, predictions = MODELS[target].backtest(flights, first_test_day)
    if model is None:
        raise CheckFailed(f"there are no flights before {first_test_day} to learn from")
    model.write().overwrite().save(model_path)
    saved_predictions = write_table(predictions, output_path, "parquet")
    log.info(
        "on flights from %s: %s",
        first_test_day,
        MODELS[target].scores(saved_predictions),
    )
    return saved_predictions


def predict_delays(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    target: Target,
    model_path: str,
) -> DataFrame:
    """Apply a saved model to a flight schedule; predicting arrival delay also needs dep_delay."""
    schedule = cleaning.normalize_key(read_table(spark, input_path, RAW_FLIGHT_SCHEMA))
    predictions = MODELS[target].predict(PipelineModel.load(model_path), schedule)
    return write_table(predictions, output_path, "parquet")
