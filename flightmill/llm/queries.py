"""Queries that run each operator on a full table in a data directory and reduce its output to digests.

Digests make results cheap to store and to compare across runs or tools.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from flightmill.llm import bpe, html_extraction, mixing, pii, quality, token_counts
from flightmill.llm.jaccard_join import find_near_duplicate_groups
from flightmill.llm.substring_dedup import remove_repeated_passages
from flightmill.llm.suffix_dedup import remove_earlier_strings
from flightmill.llm.texts import empty_if_null
from flightmill.operators.execution import ensure_parallelism
from flightmill.queries.tables import load, table_path
from flightmill.storage import glob_exists

CONTEXT_TOKENS = 2_048
TRAINING_MIX = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def earlier_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 100 bytes that occur earlier in the corpus."""
    return remove_earlier_strings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 35 words that occur more than once in the corpus."""
    return remove_repeated_passages(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(kinds: Sequence[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans([kind])).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    return token_counts.count_tokens(_load_texts(spark, data_dir)).select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids and decode them back to text."""
    return bpe.round_trip(_load_texts(spark, data_dir)).select(
        "doc_id", "n_tokens", *encoding_digests()
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(load(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "by_consensus",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.compute_mix_allocation(
        load(spark, data_dir, "documents"), TRAINING_MIX
    ).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition and compression signals and whether it passes the filter."""
    docs = _load_texts(spark, data_dir)
    evaluated = quality.judge_quality(docs, build_quality_rules(docs, data_dir))
    return evaluated.select("doc_id", *quality.SIGNALS_SCHEMA.names)


def build_quality_rules(docs: DataFrame, data_dir: str) -> quality.QualityRules:
    """Fit rules to the ``docs`` labeled good, or return the defaults if there is no labels table."""
    spark = docs.sparkSession
    if not glob_exists(spark, table_path(data_dir, "labels")):
        return quality.QualityRules()
    return quality.fit_compression_floors(
        docs, load(spark, data_dir, "labels").filter(col("quality") == 1)
    )


def encoding_digests() -> list[Column]:
    """Return SHA-256 digests of the ``ids`` and ``decoded`` columns of a round trip."""
    return [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
