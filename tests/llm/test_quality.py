"""Tests for quality signals against a brute-force reference, and for filtering of degraded text."""

import base64
import random
from pathlib import Path

import numpy as np
from pyspark.sql.functions import avg, col, xxhash64

from flightmill.llm.quality import (
    SIGNALS_SCHEMA,
    QualityRules,
    fit_compression_floors,
    judge_quality,
    filter_by_quality,
)
from flightmill.queries.tables import load
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    create_padded_df,
    generate_prose,
    read_documents,
    generate_corpus_with_duplicates,
    add_conflicting_columns,
)


def test_signals_match_brute_force(spark, small_dir):
    docs = [*generate_corpus_with_duplicates(seed=1), *read_documents(small_dir)]
    docs += [
        (None, "a #\n\n \na #\na # \n \n<|>"),
        (None, generate_prose(random.Random(1), 400_000)),
    ] * 2
    result = judge_quality(add_conflicting_columns(create_padded_df(spark, docs)))
    expected = [
        (doc_id, *brute_force.compute_repetition_signals(text)) for doc_id, text in docs
    ]
    assert_same_rows(result.select("doc_id", *SIGNALS_SCHEMA.names[:6]), expected)


def test_each_rule_reports_expected_reject_reason(spark):
    rng = random.Random(2)
    unique_words = [generate_prose(rng, 2).replace(" ", "") for _ in range(40)]

    def generate_noise(n_words):
        return " ".join(
            base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
        )

    def generate_listing(n_lines):
        return "\n".join(f"item-{i} is available" for i in range(n_lines))

    cases = [
        (generate_prose(rng, 1_500), None),
        (" ".join(unique_words[:10]), None),
        (" ".join(unique_words[:9]), "too_short"),
        (None, "too_short"),
        (" ".join(["a b c d e", *unique_words, "a b c d e"]), None),
        (" ".join(["a b c d e", *unique_words[1:], "a b c d e"]), "repeated_words"),
        (generate_listing(400), "repetitive"),
        (generate_noise(200), "incompressible"),
        (generate_listing(300) + generate_noise(200), "odd_chunks"),
        (
            generate_prose(rng, 1_500).translate(
                {code: code + 0x3CF for code in range(97, 123)}
            ),
            None,
        ),
    ]
    result = judge_quality(
        create_padded_df(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    expected = [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert_same_rows(result.select("doc_id", "reject_reason", "kept"), expected)


def test_default_compression_bounds_retain_high_quality_documents(spark, medium_dir):
    docs_df = load(spark, medium_dir, "documents")
    labels_df = load(spark, medium_dir, "labels")
    high_quality_df = (
        judge_quality(docs_df)
        .join(labels_df, "doc_id")
        .filter("quality = 1 AND NOT base_failed")
    )
    assert high_quality_df.agg(avg(col("kept").cast("int"))).first()[0] >= 0.995


def test_fitted_floors_separate_holdout_documents_by_quality(spark, medium_dir):
    large_dir = str(Path(medium_dir).with_name("sf0.1"))
    docs_df = load(spark, large_dir, "documents")
    labels_df = load(spark, large_dir, "labels")
    is_holdout = xxhash64("doc_id") % 2 == 0
    rules = fit_compression_floors(
        docs_df, labels_df.filter(~is_holdout & (col("quality") == 1))
    )
    evaluated_df = judge_quality(docs_df, rules).filter("NOT base_failed")
    by_label = evaluated_df.join(labels_df.filter(is_holdout), "doc_id").groupBy(
        "quality"
    )
    retention_rates = dict(
        collect_sorted_rows(by_label.agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[1] >= 0.995 and retention_rates[0] <= 0.5


def test_fitting_raises_floors_only_at_lengths_with_trusted_documents(spark):
    rng = random.Random(4)
    default_rules = QualityRules()
    valid_docs = [(doc_id, generate_prose(rng, 1_000)[:4_096]) for doc_id in range(50)]
    edge_case_docs = [
        (50, None),
        (51, ""),
        (52, "ab " * 1_400),
        (None, generate_prose(rng, 200)),
        valid_docs[0],
    ]
    docs_df = add_conflicting_columns(
        create_padded_df(spark, valid_docs + edge_case_docs)
    )
    fitted_rules = fit_compression_floors(docs_df, docs_df)
    (floor, ceiling), (default_floor, default_ceiling) = fitted_rules.band(
        4_096
    ), default_rules.band(4_096)
    assert floor > 1.05 * default_floor and np.isclose(ceiling, default_ceiling)
    other_sizes = np.array([0, 100, 1_000, 20_000, 1 << 30])
    assert np.allclose(fitted_rules.band(other_sizes), default_rules.band(other_sizes))
    assert filter_by_quality(
        create_padded_df(spark, valid_docs), fitted_rules
    ).count() == len(valid_docs)


def test_fitting_on_empty_input_keeps_default_bounds(spark):
    empty_df = create_padded_df(spark, [])
    sizes = np.arange(0, 1 << 21, 37)
    assert np.allclose(
        fit_compression_floors(empty_df, empty_df).band(sizes),
        QualityRules().band(sizes),
    )


def test_filter_preserves_valid_rows_and_columns(spark):
    valid_doc = (None, generate_prose(random.Random(3), 100), None)
    docs_df = add_conflicting_columns(
        create_padded_df(
            spark, [valid_doc, valid_doc, (2, "short", "a"), (3, None, "a")]
        )
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.filter("doc_id IS NULL")
    )


def test_handles_empty_input_and_evaluates_udf_once_without_shuffle(spark, small_dir):
    assert judge_quality(create_padded_df(spark, [])).collect() == []
    filtered_df = judge_quality(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).filter("kept")
    plan = get_physical_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
