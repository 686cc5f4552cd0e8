"""Tests for fingerprint values, incremental updates and similarity estimation."""

import hashlib
import random
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from flightmill.llm import fingerprints
from flightmill.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_padded_df,
    generate_prose,
    add_conflicting_columns,
)


def compute_expected_lane_sums(text: str | None) -> list[int]:
    digests = [
        hashlib.sha512(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    return [
        sum(2 * digest[lane] - 255 for digest in digests) % 2**32 for lane in range(64)
    ]


def test_fingerprint_equals_sum_of_paragraph_vectors(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\nb\n",
        "a\na",
        "a\na",
        "\n".join(map(str, range(20_000))),
    ]
    docs_df = add_conflicting_columns(
        create_padded_df(spark, [(None, text) for text in texts])
    )
    result = fingerprint_documents(docs_df).select("text", "fingerprint")
    assert_same_rows(
        result, [(text, compute_expected_lane_sums(text)) for text in texts]
    )


def test_fingerprint_is_order_independent_and_supports_incremental_updates(spark):
    def fingerprint_text(text):
        return fingerprint(lit(text))

    full_fingerprint = fingerprint_text("one\ntwo\nthree")
    invariants = [
        fingerprint_text("three\none\ntwo") == full_fingerprint,
        fingerprint_text("one\ntwo\ntwo\nthree") != full_fingerprint,
        fingerprints.add_paragraphs(fingerprint_text("one\nthree"), lit("two"))
        == full_fingerprint,
        fingerprints.delete(full_fingerprint, lit("three\none"))
        == fingerprint_text("two"),
        fingerprints.merge_fingerprints(
            fingerprint_text("two"), fingerprint_text("one\nthree")
        )
        == full_fingerprint,
        fingerprints.from_hex(fingerprints.to_hex(full_fingerprint))
        == full_fingerprint,
        estimate_similarity(full_fingerprint, full_fingerprint) == 1,
        estimate_similarity(fingerprint_text(""), fingerprint_text("")) == 1,
        estimate_similarity(fingerprint_text(""), full_fingerprint) == 0,
    ]
    assert list(spark.range(1).select(*invariants).first()) == [True] * len(invariants)


@pytest.mark.parametrize("shared", [0, 10, 18])
def test_similarity_approximates_paragraph_jaccard_index(spark, shared):
    rng, pairs = random.Random(shared), []
    for _ in range(60):
        lines = [generate_prose(rng, 8) for _ in range(40 - shared)]
        pairs.append(("\n".join(lines[:20]), "\n".join(lines[-20:])))
    similarity = estimate_similarity(fingerprint(col("one")), fingerprint(col("other")))
    pairs_df = spark.createDataFrame(pairs, ["one", "other"])
    estimates = [row[0] for row in pairs_df.select(similarity).collect()]
    assert all(0 <= value < 1 for value in estimates)
    assert mean(estimates) == pytest.approx(shared / (40 - shared), abs=0.05)


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark, small_dir):
    assert fingerprint_documents(create_padded_df(spark, [])).collect() == []
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = get_physical_plan(fingerprint_documents(docs_df))
    assert "Exchange" not in plan and "Python" not in plan
