"""Tests comparing generic operators with plain Python on small tables with skewed and null keys."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, spark_partition_id

from flightmill.operators import sampling
from flightmill.operators.diff import diff_tables
from flightmill.operators.documents import string_fields_schema, with_parsed_json
from flightmill.operators.execution import materialize
from flightmill.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    null_safe_join,
    lookup_join,
)
from flightmill.operators.ranking import WINDOW_GROUP_LIMIT_SETTING, top_n_per_group
from flightmill.operators.sequences import (
    BLOCK_COLUMN,
    WINDOW_LIMIT_SETTING,
    OrderedGroups,
)
from flightmill.operators.validation import profile_nulls
from flightmill.schemas import BIGINT, DOUBLE, STRING, build_schema
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.rows import create_df, write_files, write_parquet

KEYED_SCHEMA = build_schema(key=STRING, place=BIGINT, value=BIGINT)


def make_skewed_rows(num_rows=600):
    """Generate rows in random order, most with a single hot key or a null key."""
    rng = random.Random(7)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]),
            "place": sort_key,
            "value": rng.randrange(100) if rng.random() < 0.03 else None,
        }
        for sort_key in rng.sample(range(10 * num_rows), num_rows)
    ]


def group_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["place"]):
        groups[row["key"]].append(row)
    return groups.values()


@pytest.mark.parametrize("window_limit", [20, 10_000])
def test_ordered_groups_results_are_independent_of_block_splitting(
    spark, configure, window_limit
):
    configure(WINDOW_LIMIT_SETTING, window_limit)
    rows = make_skewed_rows()
    expected = []
    for group in group_rows(rows):
        for position, row in enumerate(group, 1):
            preceding_values = [
                r["value"] for r in group[: position - 1] if r["value"] is not None
            ]
            last_value = preceding_values[-1] if preceding_values else None
            expected.append(
                (*row.values(), position, last_value, sum(preceding_values), len(group))
            )

    ordered_groups = (
        OrderedGroups.of(create_df(spark, KEYED_SCHEMA, rows), ["key"], ["place"])
        .with_position("position")
        .with_last_before("last", col("value"))
        .with_total_before("total", col("value"))
        .with_group_size("size")
    )
    assert_same_rows(ordered_groups.to_frame(), expected)


def test_skewed_group_is_split_into_small_blocks(spark, configure):
    configure(WINDOW_LIMIT_SETTING, 20)
    ordered_groups = OrderedGroups.of(
        create_df(spark, KEYED_SCHEMA, make_skewed_rows()), ["key"], ["place"]
    )
    max_block_size = (
        ordered_groups.rows.groupBy("key", BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_block_size < 100


@pytest.mark.parametrize("early_limit", [2, 1000])
def test_top_n_is_exact_above_and_below_window_group_limit(
    spark, configure, early_limit
):
    configure(WINDOW_GROUP_LIMIT_SETTING, early_limit)
    rows = make_skewed_rows()
    expected = [
        (*row.values(), position)
        for group in group_rows(rows)
        for position, row in enumerate(group[:5], 1)
    ]
    assert_same_rows(
        top_n_per_group(create_df(spark, KEYED_SCHEMA, rows), ["key"], ["place"], 5),
        expected,
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_group(
            create_df(spark, KEYED_SCHEMA, make_skewed_rows()), ["key"], ["place"], 5
        )
    )
    assert plan.index("Exchange") < plan.index("5, Partial")


def test_materialized_df_needs_neither_source_nor_executor_storage(spark, tmp_path):
    rows = make_skewed_rows()
    source_path = tmp_path / "rows.parquet"
    num_persisted_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    materialized = materialize(
        spark.read.parquet(write_parquet(source_path, KEYED_SCHEMA, rows))
    )
    source_path.unlink()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= num_persisted_before
    assert_same_rows(materialized, [tuple(row.values()) for row in rows])


def test_null_safe_full_join_matches_null_keys(spark):
    left = create_df(
        spark, KEYED_SCHEMA, [{"place": 1}, {"key": "a", "place": 2}]
    ).drop("value")
    right = create_df(
        spark, KEYED_SCHEMA, [{"value": 3}, {"key": "b", "value": 4}]
    ).drop("place")
    expected = [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    assert_same_rows(null_safe_join(left, right, ["key"], "full"), expected)


def test_small_lookup_table_is_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined = lookup_join(spark.range(100), spark.range(10), ["id"], "left_semi")
    assert "BroadcastHashJoin" in get_physical_plan(joined)


def test_large_lookup_table_uses_sort_merge_join_with_skew_handling(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 100)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts = spark.range(0, 60_000, 1, 4).withColumn(
        "key", expr("if(id % 4 > 0, 0, id % 997)")
    )
    joined = lookup_join(facts, facts.groupBy("key").count(), ["key"])
    assert joined.toArrow().num_rows == 60_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined)


def read_with_random_draw(spark, folder, seed=42):
    return sampling.with_random_draw(
        spark.read.csv(folder, header=True), seed, sampling.file_split_key()
    )


def test_random_draws_are_independent_of_file_splits(spark, configure, tmp_path):
    lines = [f"{row['key']},{row['place']}\n" for row in make_skewed_rows()]
    single_file_dir = write_files(
        tmp_path / "whole", {"a.csv": "".join(["key,place\n", *lines])}
    )
    lines_by_file = {"a.csv": lines[:100], "b.csv": [], "c.csv": lines[100:]}
    multi_file_dir = write_files(
        tmp_path / "cut",
        {
            name: "".join(["key,place\n", *file_lines])
            for name, file_lines in lines_by_file.items()
        },
    )
    baseline_rows = collect_sorted_rows(read_with_random_draw(spark, single_file_dir))
    assert (
        collect_sorted_rows(read_with_random_draw(spark, single_file_dir, seed=43))
        != baseline_rows
    )
    configure("spark.sql.files.maxPartitionBytes", 500)
    assert (
        collect_sorted_rows(read_with_random_draw(spark, multi_file_dir))
        == baseline_rows
    )


def test_nested_samples_draw_duplicate_rows_independently(spark):
    duplicates = spark.range(20_000).select(lit("same").alias("text"))
    with_draws = sampling.with_random_draw(duplicates, 42, spark_partition_id())
    samples = sampling.nested_samples(with_draws, [1, 20, 70, 100])
    sizes = dict(samples.groupBy("percent").count().collect())
    assert sizes[100] == 20_000
    for percent in (1, 20, 70):
        fraction = percent / 100
        assert (
            abs(sizes[percent] - 20_000 * fraction)
            < 4 * (20_000 * fraction * (1 - fraction)) ** 0.5
        )


def test_random_draw_does_not_shuffle_input_rows(spark, tmp_path, stored_plans):
    plan = get_physical_plan(
        read_with_random_draw(spark, write_files(tmp_path, {"a.csv": "origin\nAAA\n"}))
    )
    [count_plan] = stored_plans["checkpoint"]
    assert "origin" not in count_plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")


def test_replicate_includes_all_rows_in_each_copy(spark):
    df = create_df(spark, KEYED_SCHEMA, make_skewed_rows(30)).drop("place")
    expected = Counter(
        (copy_no, *row) for row in collect_sorted_rows(df) for copy_no in (1, 2, 3)
    )
    assert Counter(collect_sorted_rows(sampling.replicate(df, 3))) == expected
    with pytest.raises(ValueError):
        sampling.replicate(df, 0)


def test_profile_nulls_returns_null_percentages_for_empty_table(spark):
    empty_df = create_df(spark, KEYED_SCHEMA, []).withColumnRenamed("key", "a.b")
    assert_same_rows(
        profile_nulls(empty_df), [(name, 0, None) for name in empty_df.columns]
    )


def test_diff_tables_applies_per_column_tolerance(spark):
    schema = build_schema(key=STRING, mean=DOUBLE, rate=DOUBLE)

    def make_table(*rows):
        return create_df(spark, schema, [dict(zip(schema.names, row)) for row in rows])

    baseline = make_table(
        (None, 1.0, 0.0), ("null", None, None), ("gone",), ("twice", 1.0, 1.0)
    )
    candidate = make_table(
        (None, 1.01, 0.01), ("null", 0.0, None), ("new",), ("twice",), ("twice",)
    )
    assert_same_rows(
        diff_tables(baseline, candidate, ["key"], {"mean": 0.011}),
        [
            (None, "cell", "rate", "0.0", "0.01"),
            ("null", "cell", "mean", None, "0.0"),
            ("gone", "only_in_baseline", None, None, None),
            ("new", "only_in_candidate", None, None, None),
            ("twice", "repeated_key", None, None, None),
        ],
    )
    with pytest.raises(ValueError, match="maen"):
        diff_tables(baseline, candidate, ["key"], {"maen": 0.011})


def test_document_parses_if_and_only_if_it_is_a_single_json_object(spark):
    # Corrupt a synthetic document at every offset by truncation, insertion, deletion and replacement.
    valid_json = '{"a": [1, {"b": "x"}],\n "skipped": {"c": [2.5]},\n "d": "y"\n}'
    texts = {
        valid_json[:offset] + char + suffix
        for offset in range(len(valid_json) + 1)
        for char in ["", *"{}[]\",:\\'-x"]
        for suffix in ("", valid_json[offset:], valid_json[offset + 1 :])
    } | {"{},{}", '{}],"rest":1}', '{},{}],"rest":1}}', "[{}]", "null"}
    texts |= {
        '{"d":"y"}],"x":[',
        '{"d":"y"}],"x":[1',
        '{}],"values":[{"d":"y"}',
        "{},{}]}",
    }

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except json.JSONDecodeError:
            return False

    df = create_df(spark, build_schema(text=STRING), [{"text": text} for text in texts])
    parsed = with_parsed_json(
        df, "document", col("text"), string_fields_schema(["a", "d"])
    )
    assert_same_rows(
        parsed.select("text", isnotnull("document")),
        [(text, is_json_object(text)) for text in texts],
    )
