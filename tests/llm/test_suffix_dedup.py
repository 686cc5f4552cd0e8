"""Tests for byte-level substring deduplication against a brute-force set of all sliding windows."""

import random

import numpy as np
import pytest

from flightmill.llm.suffix_dedup import remove_earlier_strings
from flightmill.llm.suffix_family import ENTRY_DTYPE, FIELDS_DTYPE, SuffixFamily
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_padded_df,
    generate_prose,
    generate_corpus_with_duplicates,
    add_conflicting_columns,
)


@pytest.mark.parametrize("width", [100, 24, 37])
def test_matches_brute_force(spark, small_blocks, width):
    docs = generate_corpus_with_duplicates(seed=width)
    result = remove_earlier_strings(
        add_conflicting_columns(create_padded_df(spark, docs)), width
    )
    assert_same_rows(
        result, brute_force.remove_duplicate_substrings(sorted(docs), width)
    )


def test_match_requires_full_window_within_one_document(spark):
    text = generate_prose(random.Random(1), 80)[:300]
    docs = list(
        enumerate(
            [text, f"#{text[:99]}#", f"%{text[:100]}%", text[:60], text[60:120]], 1
        )
    )
    result = remove_earlier_strings(create_padded_df(spark, docs)).select(
        "doc_id", "n_removed"
    )
    assert collect_sorted_rows(result) == [(1, 0), (2, 0), (3, 100), (4, 0), (5, 0)]


def test_finds_matches_across_batch_boundaries_in_long_text(spark):
    text = generate_prose(random.Random(2), 110_000)
    docs = [
        (1, text + text[250_000:270_000]),
        (2, text[-150:] + "!" + text[524_200:524_400]),
    ]
    result = remove_earlier_strings(create_padded_df(spark, docs))
    assert_same_rows(result, brute_force.remove_duplicate_substrings(docs, 100))


def test_keeps_one_copy_of_duplicate_text_and_orders_null_ids_last(spark):
    first, second = (generate_prose(random.Random(seed), 50) for seed in (3, 4))
    docs = [(7, first), (7, first), (9, second), (None, second), (None, None)]
    result = remove_earlier_strings(create_padded_df(spark, docs))
    assert_same_rows(result, brute_force.remove_duplicate_substrings(docs, 100))


def test_empty_input_returns_no_rows(spark):
    assert remove_earlier_strings(create_padded_df(spark, [])).isEmpty()


def test_final_plan_scans_documents_once(spark, small_dir):
    result = remove_earlier_strings(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result.collect()
    final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_suffix_family_compacts_levels_and_keeps_first_occurrences():
    rng = np.random.default_rng(5)
    family = SuffixFamily()
    entries = np.zeros(6_400, FIELDS_DTYPE)
    entries["head"] = rng.integers(0, 4_000, len(entries)).astype(FIELDS_DTYPE["head"])
    entries["document"] = rng.permutation(len(entries))
    for batch in np.split(entries.view(ENTRY_DTYPE), 64):
        family.add(batch)
        size_classes = [len(level).bit_length() for level in family.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    first_doc_by_head = dict(
        sorted(entries[["head", "document"]].tolist(), reverse=True)
    )
    assert family.earliest()[["head", "document"]].tolist() == sorted(
        first_doc_by_head.items()
    )
    assert len(family.repeats()) == len(entries) - len(first_doc_by_head)
