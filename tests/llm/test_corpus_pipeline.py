"""Integration tests for the corpus pipeline, where each stage reads the previous stage's output."""

import random
from collections import Counter

import corpus_pipeline
from flightmill.llm.staging import stage_to_parquet
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_padded_df,
    generate_prose,
    add_conflicting_columns,
)


def run_pipeline_stages(spark, docs_df, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        results.append(
            docs_df := stage_to_parquet(stage(spark, docs_df, data_dir), name)
        )
    return results


def test_pipeline_applies_every_stage(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    results = run_pipeline_stages(spark, docs_df, small_dir)
    assert [result_df.dtypes for result_df in results[:-1]] == [docs_df.dtypes] * 4
    filtered, deduplicated, masked, mixed, encoded = (
        result_df.collect() for result_df in results
    )

    assert 0.7 * docs_df.count() < len(filtered) < docs_df.count()
    assert not any(
        brute_force.compute_repetition_signals(row.text)[-1] for row in filtered
    )
    groups = brute_force.near_duplicate_groups([row[:2] for row in filtered], 5, 75)
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {group[2] for group in groups}
    )

    unmasked_texts = {row.doc_id: row.text for row in deduplicated}
    changed_ids = {
        row.doc_id for row in masked if row.text != unmasked_texts[row.doc_id]
    }
    assert changed_ids == {
        doc_id
        for doc_id, text in unmasked_texts.items()
        if brute_force.find_pii_spans(text)
    }
    assert not any(brute_force.find_pii_spans(row.text) for row in masked)
    assert len(masked) == len(deduplicated) and all(
        row.n_chars == len(row.text) for row in masked
    )

    def count_words(rows):
        return sum(len(brute_force.split_words(row.text)) for row in rows)

    assert set(mixed) < set(masked) and max(Counter(mixed).values()) == 2
    assert 1.4 < count_words(mixed) / count_words(masked) < 1.6
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(len(row.ids) == 4 * row.n_tokens > 0 for row in encoded)


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(1)
    text = generate_prose(rng, 300)
    rows = [
        (doc_id, edge_case_text, None)
        for doc_id, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (50, text, "a"),
        (50, text, "a"),
        (None, apply_random_edits(rng, text, 1), "b"),
        (None,),
    ]
    docs_df = add_conflicting_columns(
        create_padded_df(spark, [*rows, (51, generate_prose(rng, 50_000), "b")])
    )
    *preprocessing_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in preprocessing_stages:
        result_df = stage(spark, docs_df, "")
        assert result_df.columns == docs_df.columns
        assert {value for row in result_df.collect() for value in row[3:]} == {"extra"}
    assert len(final_stage(spark, docs_df, "").collect()) == len(rows) + 1


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_padded_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
