"""Tests for the built-in queries and CLI commands, using the stored tables."""

import hashlib
import os
import re
import struct
from html import unescape

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from flightmill import llm
from flightmill.cli import build_parser, run_command
from flightmill.llm import jobs, queries
from flightmill.llm.definitions import load_query_sql
from flightmill.queries.tables import load, table_path
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import read_documents


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.earlier_strings_removed,
        queries.near_duplicate_components,
        queries.repeated_passages_removed,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, stored_plans, query):
    assert_matches_sql(query(spark, small_dir), load_query_sql(query), small_dir)
    assert not re.search("CartesianProduct|NestedLoop", "".join(stored_plans["write"]))


def test_pii_spans_are_counted_and_listed_by_kind(spark, small_dir):
    expected = []
    for doc_id, text in read_documents(small_dir):
        spans = brute_force.find_pii_spans(text)
        kinds = [kind for kind, _, _ in spans]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = map(kinds.count, ("email", "ip", "card", "phone"))
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()), serialized_spans)
        )
    assert_same_rows(queries.personal_data_spans(spark, small_dir), expected)


def test_token_counts_and_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected_counts, expected_digests = [], []
    for doc_id, text in read_documents(small_dir):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, False)
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2_048))
        expected_digests.append(
            (doc_id, len(ids), sha256(packed), sha256(decoded.encode()))
        )
    assert_same_rows(queries.document_token_counts(spark, small_dir), expected_counts)
    assert_same_rows(queries.encoded_documents(spark, small_dir), expected_digests)


def test_extracted_text_matches_article_element(spark, medium_dir):
    expected = []
    for page in load(spark, medium_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(
        queries.page_main_texts(spark, medium_dir).drop("by_consensus"), expected
    )


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir)
    by_source = mix_df.groupBy("source", "source_size", "target")
    totals = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("longest")
    ).collect()
    assert all(abs(row.taken - row.target) <= row.longest / 2 for row in totals)
    budget = 1.5 * sum(row.source_size for row in totals)
    assert sum(row.target for row in totals) == pytest.approx(budget)
    assert mix_df.filter(col("taken") > 2 * col("size")).isEmpty()


@pytest.mark.parametrize("job", jobs.JOBS)
def test_every_command_writes_rows(spark, small_dir, tmp_path, job):
    input_path = table_path(
        small_dir, "pages" if job is jobs.extract_main_text else "documents"
    )
    if job is jobs.decode:
        jobs.encode(spark, input_path, input_path := str(tmp_path / "encoded"))
    arguments = [
        job.__name__.replace("_", "-"),
        "--input",
        input_path,
        "--output",
        f"{tmp_path}/out",
    ]
    if job is jobs.mix_sources:
        arguments += ["--weights", "src0=3", "src1=0.5"]
    if job is jobs.judge_quality:
        arguments += ["--trusted", table_path(small_dir, "labels")]
    assert run_command(build_parser(llm, jobs.JOBS), arguments) == 0
    assert (
        0
        < spark.read.parquet(f"{tmp_path}/out").count()
        <= spark.read.parquet(input_path).count()
    )
