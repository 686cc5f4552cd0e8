"""Tests for partitioning a skewed corpus in which most rows duplicate a few (ID, text) pairs."""

import random

import pytest
from pyspark.sql.functions import lit

from flightmill.llm.blocks import PartitionedCorpus
from flightmill.llm.jaccard_join import deduplicate_by_similarity
from flightmill.llm.substring_dedup import remove_repeated_passages
from flightmill.llm.suffix_dedup import remove_earlier_strings
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import create_padded_df, generate_prose, add_conflicting_columns

pytestmark = pytest.mark.usefixtures("small_blocks")

FIRST, SECOND, THIRD = (generate_prose(random.Random(seed), 90) for seed in range(3))
DISTINCT_DOCS = [(1, f"{FIRST[:250]} {THIRD}"), (2, FIRST), (3, None), (None, SECOND)]
DUPLICATED_DOCS = [
    row for row, copies in zip(DISTINCT_DOCS, [1, 400, 400, 400]) for _ in range(copies)
]


@pytest.fixture
def crowded(spark):
    return add_conflicting_columns(create_padded_df(spark, DUPLICATED_DOCS)).withColumn(
        "digest", lit("extra")
    )


def test_duplicate_rows_are_distributed_across_blocks(crowded):
    corpus = PartitionedCorpus.of(crowded)
    block_sizes = [size for _, size in corpus.rows.groupBy("block").count().collect()]
    assert sum(block_sizes) == len(DUPLICATED_DOCS)
    assert max(block_sizes) < 2 * len(DUPLICATED_DOCS) / corpus.count


def test_suffix_dedup_keeps_bytes_of_one_duplicate_row(crowded):
    expected = brute_force.remove_duplicate_substrings(DUPLICATED_DOCS, 100)
    assert_same_rows(remove_earlier_strings(crowded), expected)


def test_repeated_passages_are_removed_from_all_duplicate_rows(crowded):
    expected = brute_force.repeated_passages_removed(DUPLICATED_DOCS, 35)
    assert_same_rows(remove_repeated_passages(crowded), expected)


def test_similarity_dedup_keeps_one_row_per_duplicate_group(crowded):
    assert_same_rows(
        deduplicate_by_similarity(crowded).select("doc_id", "text"), DISTINCT_DOCS
    )
