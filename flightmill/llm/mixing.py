"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis: each document's key is an exponential variate divided by
its quality weight, and documents are selected in key order until the source's budget is reached.
Keys are hash-based, so results are deterministic across reruns and task retries. Each source's
sample is defined by a cutoff key, so documents can be selected without shuffling them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from flightmill.functions.arithmetic import total
from flightmill.llm.staging import stage_to_parquet
from flightmill.llm.texts import empty_if_null
from flightmill.llm.words import SYMBOL_PATTERN, WORD_PATTERN
from flightmill.operators.joins import null_safe_join, lookup_join
from flightmill.operators.sequences import OrderedGroups

UNIFORM_BITS = 52
SYMBOL_PENALTY = 30
BANDS_PER_DOUBLING = 32
# Weights are clamped to within this factor of 1, so that every key is positive and finite.
MAX_WEIGHT_RATIO = 1e30
PLAN_COLUMNS = ("source_size", "target", "epochs", "last_band", "last_key")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in name order, nulls last. The total target is ``budget`` times the
    corpus size, with each source capped at ``max_epochs`` times its own size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return regexp_count(empty_if_null("text"), lit(WORD_PATTERN)).cast("long")


def plain_text_quality() -> Column:
    """Return a quality weight for ``text``: 1 without markup symbols, lower as their ratio grows."""
    text = empty_if_null("text")
    symbol_ratio = regexp_count(text, lit(SYMBOL_PATTERN)) / (octet_length(text) + 1)
    return 1 / (1 + SYMBOL_PENALTY * symbol_ratio)


def sampling_key(quality: Column, seed: int) -> Column:
    """Return an exponential variate divided by ``quality``. Rows without a positive quality sort last."""
    doc_key = coalesce(col("doc_id").cast("string"), empty_if_null("text"))
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), doc_key), 64 - UNIFORM_BITS)
    raw_weight = nanvl(quality.cast("double"), lit(0.0))
    weight = least(
        greatest(raw_weight, lit(1 / MAX_WEIGHT_RATIO)), lit(MAX_WEIGHT_RATIO)
    )
    return -log((hash_bits + 0.5) / (1 << UNIFORM_BITS)) / weight


def compute_mix_allocation(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute the number of copies in the mix for each row of ``doc_id``, ``source`` and ``text``.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    and ``copies``. Documents are never split, so a source misses its target by at most half a
    document. ``quality`` defaults to :func:`plain_text_quality`.

    Null text has size 0, a null source is its own group, and rows with a null id are hashed by
    text. Rows with the same sampling key, such as duplicates, are selected or dropped together.
    Other columns are ignored, and empty input gives an empty result.
    """
    keyed_docs = _assign_sampling_keys(docs, _resolve_sampling_key(config, quality))
    with_plan = lookup_join(
        keyed_docs, _build_sampling_plan(keyed_docs, config), ["source"]
    )
    copies = _copy_count(col("key")).alias("copies")
    return with_plan.select("doc_id", "source", "size", "source_size", "target", copies)


def mix(docs: DataFrame, config: MixConfig, quality: Column | None = None) -> DataFrame:
    """Resample ``docs`` according to :func:`compute_mix_allocation`, preserving all columns."""
    key = _resolve_sampling_key(config, quality)
    rows = docs.select(struct("*").alias("row"), "source", key.alias("key"))
    with_plan = lookup_join(
        rows, _build_sampling_plan(_assign_sampling_keys(docs, key), config), ["source"]
    )
    repeats = array_repeat(lit(True), _copy_count(col("key")).cast("int"))
    return with_plan.select("row", explode(repeats)).select("row.*")


def _resolve_sampling_key(config: MixConfig, quality: Column | None) -> Column:
    return sampling_key(
        plain_text_quality() if quality is None else quality, config.seed
    )


def _assign_sampling_keys(docs: DataFrame, key: Column) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id", "source", word_count().alias("size"), key.alias("key")
    )
    return stage_to_parquet(keyed_docs, "draws")


def _copy_count(key: Column) -> Column:
    is_sampled = (_key_band(key) < col("last_band")) | (key <= col("last_key"))
    return col("epochs") + when(is_sampled, 1).otherwise(0)


def _key_band(key: Column) -> Column:
    return floor(BANDS_PER_DOUBLING * log2(key))


def _build_sampling_plan(keyed_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target size, full ``epochs`` and sampling cutoff for the remainder."""
    sizes = keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    sources = _with_targets(_with_weights(sizes, config), config).withColumn(
        "epochs", epochs
    )

    remainder = col("target") - col("epochs") * col("source_size")
    budgets = sources.select("source", remainder.alias("budget"))
    cutoff_keys = _find_cutoff_keys(keyed_docs, budgets)
    return null_safe_join(sources, cutoff_keys, ["source"], "left").select(
        "source", *PLAN_COLUMNS
    )


def _find_cutoff_keys(keyed_docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the sampling key at which each source's cumulative size reaches its ``budget``.

    The prefix sum is first computed over narrow key bands, at most a few thousand per source. Only
    the band containing the cutoff, under 1% of the documents, then needs to be sorted.
    """
    size = col("size")
    size_before = col("ahead")
    budget = col("budget")
    banded = keyed_docs.withColumn("band", _key_band(col("key")))
    running_total = F.sum(size).over(Window.partitionBy("source").orderBy("band"))
    band_sizes = banded.groupBy("source", "band").agg(F.sum(size).alias("size"))
    cutoff_bands = (
        null_safe_join(
            band_sizes.withColumn("ahead", running_total - size), budgets, ["source"]
        )
        .filter((size_before < budget) & (budget <= size_before + size))
        .select("source", "band", (budget - size_before).alias("budget"))
    )
    key_sizes = (
        lookup_join(banded, cutoff_bands, ["source", "band"], "inner")
        .groupBy("source", "band", "budget", "key")
        .agg(F.sum(size).alias("size"))
    )
    cumulative = (
        OrderedGroups.of(key_sizes, ["source"], ["key"])
        .with_total_before("ahead", size)
        .to_frame()
    )
    return cumulative.groupBy("source").agg(
        F.max("band").alias("last_band"),
        F.max(when(size_before + size / 2 < budget, col("key"))).alias("last_key"),
    )


def _with_weights(sizes: DataFrame, config: MixConfig) -> DataFrame:
    if isinstance(config.weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(s), w) for s, w in config.weights.items()
        ]
        weight = coalesce(*weight_cases, lit(0))
    else:
        with_sort_keys = sizes.withColumns(
            {"corpus": lit(0), "unnamed": isnull("source")}
        )
        ranked = OrderedGroups.of(
            with_sort_keys, ["corpus"], ["unnamed", "source"]
        ).with_position("turn")
        sizes = ranked.to_frame()
        weight_array = lit([float(weight) for weight in config.weights])
        weight = weight_array[(col("turn") - 1) % len(config.weights)]
    weighted = sizes.select(
        "source", "source_size", weight.cast("double").alias("weight")
    )
    return stage_to_parquet(weighted, "sources")


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    weight = col("weight")
    size = col("source_size")
    max_size = config.max_epochs * size
    size_per_weight = 0.0
    while True:
        is_capped = max_size <= size_per_weight * weight
        remaining_budget = config.budget * total(size) - total(
            when(is_capped, max_size)
        )
        next_estimate = sources.agg(
            try_divide(remaining_budget, total(when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= size_per_weight:
            return sources.withColumn(
                "target", least(max_size.cast("double"), size_per_weight * weight)
            )
        size_per_weight = next_estimate
