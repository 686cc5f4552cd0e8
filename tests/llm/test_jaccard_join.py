"""Tests for the Jaccard join and connected components against a brute-force all-pairs reference."""

import random

import pytest

from flightmill.llm import jaccard_join
from flightmill.llm.components import connected_components
from flightmill.llm.jaccard_join import (
    SimilarityConfig,
    deduplicate_by_similarity,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_padded_df,
    generate_prose,
    generate_corpus_with_duplicates,
    add_conflicting_columns,
)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(block_rows=4),
        SimilarityConfig(width=3, percent=50, block_cells=500),
    ],
    ids=["whole groups", "pivots", "loose"],
)
def test_components_match_brute_force(spark, small_blocks, similarity):
    docs = generate_corpus_with_duplicates(
        seed=similarity.block_rows + similarity.width
    )
    result = find_near_duplicate_groups(
        add_conflicting_columns(create_padded_df(spark, docs)), similarity
    )
    expected = brute_force.near_duplicate_groups(
        docs, similarity.width, similarity.percent
    )
    assert_same_rows(result.drop("identity"), [row[:3] for row in expected])


def test_counts_each_edge_once_with_broadcast_disabled(spark, small_blocks, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = generate_corpus_with_duplicates(seed=1)
    similarity = SimilarityConfig(block_rows=8)
    result = find_near_duplicate_groups(
        create_padded_df(spark, docs), similarity, count_links=True
    )
    assert_same_rows(
        result.drop("identity"), brute_force.near_duplicate_groups(docs, 5, 75)
    )


@pytest.mark.parametrize(
    "own_words", [(18, 30), (1, 30)], ids=["none link", "some link"]
)
def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch, own_words):
    rng, tile_row_counts = random.Random(5), []
    template = generate_prose(rng, 100)
    docs = [
        (i, f"{template} {i} {generate_prose(rng, rng.randint(*own_words))}")
        for i in range(400)
    ]
    original_of_tiles = jaccard_join._BlockMatrixProduct._of_tiles

    def spy_of_tiles(product, members):
        tile_row_counts.append(members.count())
        return original_of_tiles(product, members)

    monkeypatch.setattr(jaccard_join._BlockMatrixProduct, "_of_tiles", spy_of_tiles)
    result = find_near_duplicate_groups(
        create_padded_df(spark, docs), SimilarityConfig(block_rows=8)
    )
    expected = brute_force.near_duplicate_groups(docs, 5, 75)
    assert_same_rows(result.drop("identity"), [row[:3] for row in expected])
    assert sum(tile_row_counts) < 3 * len(docs)


def test_handles_threshold_boundary_and_extreme_text_lengths(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(104)]
    long_text = generate_prose(rng, 60_000)
    texts = {
        1: " ".join(words),
        2: " ".join(words[:79]),
        3: " ".join(words[-78:]),
        4: "Two words",
        5: "two\nWORDS",
        6: "two words more",
        7: "É",
        8: "é",
        9: long_text,
        10: apply_random_edits(rng, long_text, 900),
    }
    result = find_near_duplicate_groups(create_padded_df(spark, list(texts.items())))
    components = dict(collect_sorted_rows(result.select("doc_id", "component_id")))
    assert components == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 9}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    first, second, third = (generate_prose(rng, 200) for _ in range(3))
    retained_rows = [
        (1, first, "a"),
        (4, second, None),
        (None, third, "b"),
        (5, None, "a"),
        (6, "", "a"),
    ]
    duplicate_rows = [
        (2, apply_random_edits(rng, first, 1), "b"),
        (None, first, "a"),
        (4, second, None),
    ]
    result = deduplicate_by_similarity(
        add_conflicting_columns(create_padded_df(spark, retained_rows + duplicate_rows))
    )
    expected = add_conflicting_columns(create_padded_df(spark, retained_rows))
    assert result.columns == expected.columns
    assert_same_rows(result, expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_padded_df(spark, [])).isEmpty()


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(4).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (201, 200),
        (7, 7),
    ]
    result = connected_components(spark.createDataFrame(edges, "node long, root long"))
    assert_same_rows(result, [(node, 0) for node in range(1, 100)] + [(201, 200)])
