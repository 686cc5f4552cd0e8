"""Build and query the version history of clean flights, with validity periods (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from flightmill.functions.clock import timestamp_ntz_literal
from flightmill.operators.execution import materialize
from flightmill.operators.joins import broadcast_if_small, null_safe_join
from flightmill.operators.ranking import first_per_key
from flightmill.operators.sequences import OrderedGroups
from flightmill.operators.validation import REJECT_REASON
from flightmill.plans import cleaning, corrections
from flightmill.schemas import FLIGHT_KEY

VALUE_COLUMNS = cleaning.KEYED_COLUMNS[len(FLIGHT_KEY) :]


def build_version_history(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per flight version, merging consecutive records with identical values.

    ``valid_from`` and ``update_id`` are null for versions from the raw data, and ``valid_to`` is
    null for current versions. Ties on ``sent_at`` go to the highest ``update_id``, and a rejected
    update leaves a gap in the history. Only flights that have an update are sorted by time.
    """
    validated = cleaning.label(cleaning.validate(updates))
    deduped_updates = materialize(
        first_per_key(validated, [*FLIGHT_KEY, "sent_at"], [desc("update_id")]).select(
            *cleaning.KEYED_COLUMNS, "sent_at", "update_id", REJECT_REASON
        )
    )
    initial_rows = materialize(
        corrections.build_initial_rows(raw).select(*deduped_updates.columns)
    )
    updated_keys = broadcast_if_small(
        materialize(deduped_updates.select(*FLIGHT_KEY).distinct())
    )
    unchanged = null_safe_join(
        initial_rows, updated_keys, FLIGHT_KEY, "left_anti"
    ).withColumn("version", lit(1))
    periods = _build_validity_periods(
        null_safe_join(initial_rows, updated_keys, FLIGHT_KEY, "left_semi").unionByName(
            deduped_updates
        )
    )
    return periods.unionByName(unchanged, allowMissingColumns=True).select(
        *FLIGHT_KEY,
        col("version").cast("int"),
        "valid_from",
        "valid_to",
        "update_id",
        *VALUE_COLUMNS,
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the :func:`build_version_history` rows that were valid at ``as_of``.

    An update takes effect at its ``sent_at`` time, inclusive.
    """
    has_started = isnull("valid_from") | (
        col("valid_from") <= timestamp_ntz_literal(as_of)
    )
    not_expired = isnull("valid_to") | (col("valid_to") > timestamp_ntz_literal(as_of))
    return history.filter(has_started & not_expired)


def _build_validity_periods(records: DataFrame) -> DataFrame:
    """Derive validity periods; each change to a flight may close one version and open the next."""
    state = col("state")
    previous_state = col("earlier.state")
    previous_version = col("opened")
    is_change = ~state.eqNullSafe(previous_state)
    opens_version = is_change & state.isNotNull()
    closes_version = is_change & previous_state.isNotNull()
    states = records.select(
        *FLIGHT_KEY,
        "sent_at",
        "update_id",
        when(isnull(REJECT_REASON), struct(*VALUE_COLUMNS)).alias("state"),
    )
    affected_versions = array_compact(
        array(
            when(closes_version, previous_version),
            when(opens_version, previous_version + 1),
        )
    )
    is_version_start = col("version") > previous_version
    return (
        OrderedGroups.of(states, FLIGHT_KEY, ["sent_at"])
        .with_last_before("earlier", struct(state))
        .with_total_before("opened", opens_version.cast("int"))
        .to_frame()
        .withColumn("version", explode(affected_versions))
        .groupBy(*FLIGHT_KEY, "version")
        .agg(
            F.max(when(is_version_start, col("sent_at"))).alias("valid_from"),
            F.max(when(~is_version_start, col("sent_at"))).alias("valid_to"),
            F.max(when(is_version_start, col("update_id"))).alias("update_id"),
            *(
                F.max(when(is_version_start, state[name])).alias(name)
                for name in VALUE_COLUMNS
            ),
        )
    )
