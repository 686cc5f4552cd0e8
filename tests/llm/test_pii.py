"""Tests for PII detection and masking. All addresses and numbers are synthetic test data."""

import random

import pytest

from flightmill.llm.pii import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from tests.comparing import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_padded_df,
    read_documents,
    add_conflicting_columns,
)

MASKING_CASES = {
    "👩 é ann@mail.example.com, 10.0.0.256 or 10.0.0.255.": "👩 é [EMAIL], 10.0.0.256 or [IP].",
    "4111 1111 1111 1111 but 4111-1111-1111-1112": "[CARD] but 4111-1111-1111-1112",
    "Call +1 (202) 555-0147": "Call [PHONE]",
    "x.4111111111111111@example.org!": "[EMAIL]!",
    "version 1.2.3.4": "version [IP]",
    "to GB82 WEST 1234 5698 7654 32 today": "to [IBAN] today",
    "to GB82 WEST 1234 5698 7654 33 today": None,
    "serial DE89370400440532013000": None,
    "order paid from account DE89370400440532013000": "order paid from account [IBAN]",
    "SSN: 219-09-9999": "SSN: [SSN]",
    "SSN: 666-09-9999": None,
    "part 219-09-9999": None,
    "Téléphone (202) 555-0147": "Téléphone [LOCAL_PHONE]",
    "202.555.0148 (fax)": "[LOCAL_PHONE] (fax)",
    "hotel 202-555-0147": None,
}


def collect_spans_by_text(spark, texts):
    spans_df = find_personal_data(
        add_conflicting_columns(create_padded_df(spark, [(1, t) for t in texts]))
    )
    rows = spans_df.select("text", "spans").collect()
    assert len(rows) == len(texts)
    return dict(rows)


def test_high_confidence_recognizers_match_brute_force(spark, small_dir):
    rng = random.Random(1)
    high_confidence_kinds = {
        recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS
    }
    fragments = [
        *"0123456789" * 2,
        *"....  --++@@()a_é😀\n",
        "255.",
        "a.b",
        "4111111111111111",
        "+49 ",
    ]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(1_500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f+g@h.i",
        "0000000000000000000001.2.3.4.5.6.7.8",
    ]
    texts += [text for _, text in read_documents(small_dir)]
    for text, spans in collect_spans_by_text(spark, texts).items():
        actual = [
            (span.kind, span.start, span.end)
            for span in spans
            if span.kind in high_confidence_kinds
        ]
        assert actual == brute_force.find_pii_spans(text), text
        for span in spans:
            span_bytes = text.encode()[span.byte_start : span.byte_end]
            assert span_bytes.decode() == text[span.start : span.end]


def test_masking_respects_checksums_and_context(spark):
    texts = [*MASKING_CASES, *EDGE_CASE_TEXTS]
    docs_df = add_conflicting_columns(create_padded_df(spark, list(enumerate(texts))))
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    masked_texts = [row.text for row in masked_df.orderBy("doc_id").collect()]
    assert masked_texts == [MASKING_CASES.get(text) or text for text in texts]


def test_context_words_raise_or_lower_confidence_score(spark):
    texts = [
        "host 10.1.2.3",
        "at 10.1.2.3",
        "10.1.2.3 build",
        f"host{' ' * 50}10.1.2.3",
    ]
    spans = collect_spans_by_text(spark, texts)
    assert [spans[text][0].score for text in texts] == [100, 70, 50, 70]


def test_handles_long_repetitive_text_and_many_spans(spark):
    n_repeats = 400_000
    non_pii_texts = [
        "1 " * n_repeats,
        "a" * n_repeats + "@",
        "+1" + "." * n_repeats,
        "7" * n_repeats + ".1.1.1",
    ]
    texts = [*non_pii_texts, "a@b" + ".c" * n_repeats, "é a@b.c " * 20_000]
    masked_df = mask_personal_data(
        create_padded_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == [
        *non_pii_texts,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(
    spark, small_dir, operator
):
    assert operator(create_padded_df(spark, [])).collect() == []
    plan = get_physical_plan(
        operator(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan
