"""Commands that read an input table, apply one operator and write the result as Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightmill.llm import (
    bpe,
    fingerprints,
    html_extraction,
    jaccard_join,
    mixing,
    pii,
    quality,
    substring_dedup,
    suffix_dedup,
    token_counts,
)
from flightmill.llm.jaccard_join import SimilarityConfig
from flightmill.sources.sinks import write_table
from flightmill.sources.tables import read_table


def extract_main_text(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Extract and write the main text of each web page."""
    pages = read_table(spark, input_path)
    return write_table(html_extraction.extract_main_text(pages), output_path, "parquet")


def judge_quality(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    trusted_path: str | None = None,
) -> DataFrame:
    """Write all documents with their quality signals, partitioned into kept=true and kept=false.

    If a table of trusted document ids is given, compression floors are first fitted to those documents.
    """
    docs = read_table(spark, input_path)
    rules = quality.QualityRules()
    if trusted_path:
        rules = quality.fit_compression_floors(docs, read_table(spark, trusted_path))
    return write_table(
        quality.judge_quality(docs, rules), output_path, "parquet", ["kept"]
    )


def fingerprint(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write each document's id and its order-independent fingerprint."""
    fingerprinted = fingerprints.fingerprint_documents(read_table(spark, input_path))
    hex_fingerprint = fingerprints.to_hex(col("fingerprint")).alias("fingerprint")
    return write_table(
        fingerprinted.select("doc_id", hex_fingerprint), output_path, "parquet"
    )


def group_near_duplicates(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Write each document's near-duplicate group."""
    docs = read_table(spark, input_path)
    groups = jaccard_join.find_near_duplicate_groups(docs, similarity, count_links)
    return write_table(groups, output_path, "parquet")


def drop_near_duplicates(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Write one document per near-duplicate group."""
    deduplicated = jaccard_join.deduplicate_by_similarity(
        read_table(spark, input_path), similarity
    )
    return write_table(deduplicated, output_path, "parquet")


def remove_earlier_strings(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_bytes: int = suffix_dedup.MIN_BYTES,
) -> DataFrame:
    """Write each document's bytes, removing long substrings that occur earlier in the corpus."""
    deduplicated = suffix_dedup.remove_earlier_strings(
        read_table(spark, input_path), min_bytes
    )
    return write_table(deduplicated, output_path, "parquet")


def remove_repeated_passages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    window: int = substring_dedup.WINDOW_WORDS,
) -> DataFrame:
    """Write each document's words, removing every occurrence of long duplicate passages."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, input_path), window
    )
    return write_table(deduplicated, output_path, "parquet")


def mask_personal_data(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_score: int = pii.MIN_SCORE,
) -> DataFrame:
    """Write the documents with PII replaced by placeholders."""
    masked = pii.mask_personal_data(read_table(spark, input_path), min_score=min_score)
    return write_table(masked, output_path, "parquet")


def mix_sources(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    weights: Mapping[str, float],
    budget: float = mixing.MixConfig.budget,
    max_epochs: int = mixing.MixConfig.max_epochs,
    seed: int = mixing.MixConfig.seed,
) -> DataFrame:
    """Write the documents resampled to match the source weights, given as source=weight."""
    config = mixing.MixConfig(weights, budget, max_epochs, seed)
    return write_table(
        mixing.mix(read_table(spark, input_path), config), output_path, "parquet"
    )


def count_tokens(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write each document's id and token count."""
    counted = token_counts.count_tokens(read_table(spark, input_path), tokenizer_file)
    return write_table(counted.select("doc_id", "n_tokens"), output_path, "parquet")


def encode(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents with packed token ids in place of their text."""
    encoded = bpe.encode(read_table(spark, input_path), tokenizer_file)
    return write_table(encoded.drop("text"), output_path, "parquet")


def decode(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write encoded documents with their decoded text in place of their token ids."""
    decoded = bpe.decode(read_table(spark, input_path), tokenizer_file)
    return write_table(decoded.drop("ids"), output_path, "parquet")


JOBS = (
    extract_main_text,
    judge_quality,
    fingerprint,
    group_near_duplicates,
    drop_near_duplicates,
    remove_earlier_strings,
    remove_repeated_passages,
    mask_personal_data,
    mix_sources,
    count_tokens,
    encode,
    decode,
)
