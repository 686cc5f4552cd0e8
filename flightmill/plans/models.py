"""Flight delay models trained with Spark ML.

The delay models are linear models over hashed features. Feature hashing needs no vocabulary, so
nulls and unseen airports or carriers need no special handling. Flights with identical features and
label are aggregated into one weighted example, so training cost grows far slower than flight count.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    weekday,
)

from flightmill.functions.arithmetic import total
from flightmill.functions.delays import LATE_MINUTES, delay_band
from flightmill.operators.execution import materialize
from flightmill.plans.cleaning import deduplicate_valid_flights
from flightmill.schemas import FLIGHT_KEY

TEST_START_DATE = date(2024, 10, 1)
EXTRA_SCHEDULE_COLUMNS = ("crs_elapsed_time", "distance")

NUM_HASHED_FEATURES = 1 << 14

# Training stops when the relative loss improvement drops below this, with no iteration limit.
TOLERANCE = 1e-6
UNLIMITED_PASSES = 2**31 - 1

# Divided by the training flight count, so it only shrinks coefficients supported by few flights.
RIDGE_PENALTY = 20

# A typical schedule allows this long for taxiing and climbing, plus the distance at this speed.
GROUND_MINUTES = 45
MILES_PER_MINUTE = 8

PROFILE_FEATURES = ("medium_share", "high_share", "cancelled_share")
MIN_PROFILE_FLIGHTS = 50
NUM_AIRPORT_CLUSTERS = 4
CLUSTER_SEED = 42


def get_operated_flights(raw: DataFrame) -> DataFrame:
    """Return the schedule and delays of valid, deduplicated, non-cancelled flights with a date."""
    deduplicated = deduplicate_valid_flights(raw, EXTRA_SCHEDULE_COLUMNS)
    operated = deduplicated.filter((col("cancelled") == 0) & isnotnull("fl_date"))
    return operated.select(
        *FLIGHT_KEY, *EXTRA_SCHEDULE_COLUMNS, "dep_delay", "arr_delay"
    )


class DelayModel(ABC):
    """Base class for models trained on schedule features from :func:`get_operated_flights`."""

    # Fallback estimate used when the training set is empty.
    untrained_estimate: float

    @abstractmethod
    def learner(self) -> LinearRegression | LogisticRegression:
        """Return the estimator, configured with its loss function."""

    @abstractmethod
    def features(self) -> dict[str, Column]:
        """Return the feature expressions: categorical strings and roughly unit-scale numbers."""

    @abstractmethod
    def label(self) -> Column:
        """Return the label expression."""

    @abstractmethod
    def estimate(self) -> Column:
        """Return the fitted model's estimate of the label."""

    @abstractmethod
    def prediction(self, estimate: Column) -> Column:
        """Convert an estimate to the aliased prediction column."""

    @abstractmethod
    def outcome(self) -> list[Column]:
        """Return the ground-truth columns to output alongside the prediction."""

    @abstractmethod
    def scores(self, predictions: DataFrame) -> dict[str, float]:
        """Compute evaluation metrics for the predictions from :meth:`backtest`."""

    def fit(
        self, train_df: DataFrame, tolerance: float = TOLERANCE
    ) -> PipelineModel | None:
        """Train on all of ``train_df`` until convergence, or return None if it is empty."""
        featurized = train_df.withColumns({**self.features(), "label": self.label()})
        grouped = featurized.groupBy(*self.features(), "label")
        examples = materialize(grouped.agg(F.count("*").alias("weight")))
        flight_count = examples.agg(total("weight")).first()[0]
        if not flight_count:
            return None
        hasher = FeatureHasher(
            inputCols=list(self.features()),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        # Drop unused hash buckets: most are empty, and optimiser cost grows with the vector size.
        nonzero_counts = (
            hasher.transform(examples)
            .agg(Summarizer.numNonZeros(col("features")))
            .first()[0]
        )
        used_indices = [index for index, count in enumerate(nonzero_counts) if count]
        slicer = VectorSlicer(
            inputCol="features", outputCol="used_features", indices=used_indices
        )
        estimator = self.learner().setParams(
            featuresCol="used_features",
            weightCol="weight",
            regParam=RIDGE_PENALTY / flight_count,
            standardization=False,
            tol=tolerance,
            maxIter=UNLIMITED_PASSES,
        )
        return Pipeline(stages=[hasher, slicer, estimator]).fit(examples)

    def predict(
        self, model: PipelineModel | None, flights: DataFrame, *extra_columns: Column
    ) -> DataFrame:
        """Return the key, ``extra_columns`` and prediction for each flight."""
        estimate = lit(self.untrained_estimate)
        if model is not None:
            flights = model.transform(flights.withColumns(self.features()))
            estimate = self.estimate()
        return flights.select(*FLIGHT_KEY, *extra_columns, self.prediction(estimate))

    def backtest(
        self, flights: DataFrame, test_start_date: date = TEST_START_DATE
    ) -> tuple[PipelineModel | None, DataFrame]:
        """Train on flights before ``test_start_date``; return the model and holdout predictions."""
        is_train = col("fl_date") < test_start_date
        model = self.fit(flights.filter(is_train))
        return model, self.predict(model, flights.filter(~is_train), *self.outcome())


class LateDepartureModel(DelayModel):
    """Predicts the probability that a scheduled flight departs late."""

    untrained_estimate = 0.5

    def learner(self) -> LogisticRegression:
        return LogisticRegression()

    def features(self) -> dict[str, Column]:
        hour = floor(col("crs_dep_time") / 100)
        return {
            "by_carrier": col("op_unique_carrier"),
            "from_airport": col("origin"),
            "on_weekday": weekday("fl_date").cast("string"),
            "at_hour": hour.cast("string"),
            "half_days_after_noon": hour / 12 - 1,
        }

    def label(self) -> Column:
        return _is_late_departure().cast("double")

    def estimate(self) -> Column:
        return vector_to_array(col("probability"))[1]

    def prediction(self, estimate: Column) -> Column:
        return estimate.alias("late_probability")

    def outcome(self) -> list[Column]:
        return [_is_late_departure().alias("late")]

    def scores(self, predictions: DataFrame) -> dict[str, float]:
        labelled = predictions.withColumn("label", col("late").cast("double"))
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability")
        return {"area_under_roc": evaluator.evaluate(labelled)}


class ArrivalDelayModel(DelayModel):
    """Predicts arrival delay as departure delay plus the minutes lost or recovered en route."""

    untrained_estimate = 0.0

    def learner(self) -> LinearRegression:
        """Use Huber loss, which is linear for large errors and so robust to mistyped delays."""
        return LinearRegression(loss="huber")

    def features(self) -> dict[str, Column]:
        slack = (
            col("crs_elapsed_time")
            - col("distance") / MILES_PER_MINUTE
            - GROUND_MINUTES
        )
        return {
            "by_carrier": col("op_unique_carrier"),
            "from_airport": col("origin"),
            "to_airport": col("dest"),
            # Roughly linear near zero (in half-hour units) and logarithmic for large values.
            "slack": F.round(2 * asinh(slack / 60), 1),
        }

    def label(self) -> Column:
        return col("arr_delay") - col("dep_delay")

    def estimate(self) -> Column:
        return col("prediction")

    def prediction(self, estimate: Column) -> Column:
        return (col("dep_delay") + estimate).alias("predicted_arr_delay")

    def outcome(self) -> list[Column]:
        return [col("dep_delay"), col("arr_delay")]

    def scores(self, predictions: DataFrame) -> dict[str, float]:
        absolute_error = F.abs(col("predicted_arr_delay") - col("arr_delay"))
        return (
            predictions.agg(avg(absolute_error).alias("mean_absolute_error"))
            .first()
            .asDict()
        )


def build_airport_profiles(
    flights: DataFrame, min_flights: int = MIN_PROFILE_FLIGHTS
) -> DataFrame:
    """Compute medium-delay, high-delay and cancellation rates for airports with enough flights."""
    band = delay_band(col("dep_delay"))
    conditions = (band == "medium", band == "high", col("cancelled") == 1)
    shares = [
        (count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(PROFILE_FEATURES, conditions, strict=True)
    ]
    airports = flights.groupBy("origin").agg(F.count("*").alias("flights"), *shares)
    return airports.filter(col("flights") >= min_flights)


def cluster_airports(
    profiles: DataFrame, num_clusters: int = NUM_AIRPORT_CLUSTERS
) -> DataFrame:
    """Add a k-means ``cluster_id`` to each profile from :func:`build_airport_profiles`."""
    # Sort so that the seed selects the same initial centroids in every run.
    profiles = materialize(profiles.orderBy("origin"))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="features")
    featurized = assembler.transform(profiles)
    model = KMeans(k=num_clusters, seed=CLUSTER_SEED, predictionCol="cluster_id").fit(
        featurized
    )
    return model.transform(featurized).drop("features")


def _is_late_departure() -> Column:
    return col("dep_delay") >= LATE_MINUTES
