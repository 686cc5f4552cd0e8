"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mask, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Every stage
supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flightmill.llm import bpe, jaccard_join, mixing, pii, quality
from flightmill.llm.queries import TRAINING_MIX, encoding_digests, build_quality_rules
from flightmill.llm.staging import stage_to_parquet
from flightmill.operators.execution import ensure_parallelism
from flightmill.queries.tables import load


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including those with null or empty text."""
    docs = ensure_parallelism(docs)
    return quality.filter_by_quality(docs, build_quality_rules(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster."""
    return jaccard_join.deduplicate_by_similarity(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = pii.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting each row zero, one or two times."""
    return mixing.mix(docs, TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ``ids``, with digests of the IDs and the decoded text."""
    encoded_df = bpe.round_trip(docs.select("doc_id", "source", "text"))
    return encoded_df.select("doc_id", "source", "n_tokens", "ids", *encoding_digests())


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output to Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
