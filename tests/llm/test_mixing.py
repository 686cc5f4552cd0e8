"""Tests for source mixing against hand-computed targets and a sort-based reference sample."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from flightmill.llm.mixing import (
    MixConfig,
    compute_mix_allocation,
    mix,
    plain_text_quality,
    sampling_key,
)
from flightmill.operators.joins import BROADCAST_LIMIT_SETTING
from flightmill.operators.sequences import WINDOW_LIMIT_SETTING
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import create_padded_df, add_conflicting_columns

RECIPE = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)


def make_ten_word_documents(counts: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]


def totals(allocation_df):
    sampled_size = F.sum(col("copies") * col("size"))
    return allocation_df.groupBy("source", "source_size", "target").agg(sampled_size)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # The 3,000-word budget is split by weights 5, 2, 1, 5 and 2. "B" and the empty "é" reach
    # the epoch cap first, then "a"; "b" and null split the remaining 2,100 words in a 1:2 ratio.
    docs = make_ten_word_documents({"B": 10, "a": 35, "b": 75, None: 80}) + [
        (999, None, "é")
    ]
    allocation_df = compute_mix_allocation(
        add_conflicting_columns(create_padded_df(spark, docs)), RECIPE
    )
    expected = [
        ("B", 100, 200.0, 200),
        ("a", 350, 700.0, 700),
        ("b", 750, 700.0, 700),
        ("é", 0, 0.0, 0),
        (None, 800, 1400.0, 1400),
    ]
    assert_same_rows(totals(allocation_df), expected)
    copy_counts_df = allocation_df.filter("source IS NULL").groupBy("copies").count()
    assert collect_sorted_rows(copy_counts_df) == [(1, 20), (2, 60)]


def test_skewed_source_is_sampled_in_key_order(spark, small_dir, configure):
    configure(WINDOW_LIMIT_SETTING, 20)
    configure(BROADCAST_LIMIT_SETTING, -1)
    source = when(col("doc_id") % 2 == 0, "hot").otherwise(col("source"))
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn(
        "source", source
    )
    keys = dict(
        collect_sorted_rows(
            docs_df.select("doc_id", sampling_key(plain_text_quality(), seed=0))
        )
    )
    cumulative_sizes = defaultdict(int)
    for row in sorted(
        compute_mix_allocation(docs_df.repartition(5), RECIPE).collect(),
        key=lambda r: keys[r.doc_id],
    ):
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_sizes[row.source] + row.size / 2 < remainder
        )
        cumulative_sizes[row.source] += row.size


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs_df = create_padded_df(
        spark, make_ten_word_documents({"web": 3_000, "unlisted": 1_000})
    )
    quality = lit([4.0, 1.0, None])[col("doc_id") % 3]
    sampled_rows = mix(
        docs_df, MixConfig(weights={"web": 1}, budget=0.1), quality
    ).collect()
    class_counts = Counter(row.doc_id % 3 for row in sampled_rows)
    assert {row.source for row in sampled_rows} == {"web"} and len(sampled_rows) == 400
    assert (
        class_counts[0] / class_counts[1] == pytest.approx(3.5, abs=1)
        and not class_counts[2]
    )


def test_mix_replicates_rows_according_to_allocation(spark):
    rows = make_ten_word_documents({"a": 30, None: 30})
    rows += [
        rows[0],
        (None, "no id", "a"),
        (None, None, None),
        (70, "word " * 100_000, "long"),
    ]
    docs_df = add_conflicting_columns(create_padded_df(spark, rows))
    mixed_df = mix(docs_df, RECIPE)
    assert mixed_df.columns == docs_df.columns and mixed_df.subtract(docs_df).isEmpty()
    expected = (
        compute_mix_allocation(docs_df, RECIPE)
        .filter("copies > 0")
        .groupBy("doc_id")
        .agg(F.sum("copies"))
    )
    assert_same_rows(mixed_df.groupBy("doc_id").count(), expected)


def test_empty_input_returns_no_rows(spark):
    assert compute_mix_allocation(create_padded_df(spark, []), RECIPE).isEmpty()
