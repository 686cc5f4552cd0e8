"""Tests for repeated passage removal against a brute-force count of all sliding windows."""

import random

import pytest

from flightmill.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_padded_df,
    generate_prose,
    generate_corpus_with_duplicates,
    add_conflicting_columns,
)


@pytest.mark.parametrize(("window", "first_probe"), [(35, 9), (35, 1), (8, 8)])
def test_matches_brute_force(spark, small_blocks, window, first_probe):
    docs = generate_corpus_with_duplicates(seed=first_probe)
    docs_df = add_conflicting_columns(create_padded_df(spark, docs))
    result = remove_repeated_passages(docs_df, window, first_probe)
    assert_same_rows(result, brute_force.repeated_passages_removed(docs, window))


def test_removes_all_occurrences_of_full_window_matches_only(spark):
    words = [f"w{i}" for i in range(100)]
    passages = [words, words[:34], words[60:95], [word.upper() for word in words]]
    docs = [(doc_id, " ".join(passage)) for doc_id, passage in enumerate(passages)]
    result = remove_repeated_passages(create_padded_df(spark, docs)).select(
        "doc_id", "n_removed"
    )
    assert collect_sorted_rows(result) == [(0, 35), (1, 0), (2, 35), (3, 0)]


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = generate_prose(random.Random(1), 150_000)
    short_text = generate_prose(random.Random(2), 40)
    docs = [
        (1, f"{long_text} {long_text[5_000:6_000]}"),
        (2, short_text),
        (2, short_text),
        (None, long_text[-400:]),
    ]
    result = remove_repeated_passages(create_padded_df(spark, docs))
    assert_same_rows(result, brute_force.repeated_passages_removed(docs, 35))


@pytest.mark.parametrize(
    "docs", [[], [(1, None)], [(1, generate_prose(random.Random(3), 90))]]
)
def test_handles_input_without_duplicate_candidates(spark, docs):
    result = remove_repeated_passages(create_padded_df(spark, docs))
    assert_same_rows(result, brute_force.repeated_passages_removed(docs, 35))


def test_final_plan_scans_documents_once(spark, small_dir):
    result = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result.collect()
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
