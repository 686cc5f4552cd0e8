"""Detect and mask personal data (PII) using built-in Spark functions.

Regexes find candidate spans, validators such as the Luhn and mod-97 checksums confirm them, and
context words adjust their score. Rows are processed independently, with no shuffle or Python UDFs.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from flightmill.llm.expressions import array_sum, let, prefix_scan
from flightmill.llm.texts import empty_if_null

CONTEXT_BEFORE = 40
CONTEXT_AFTER = 20
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 20
NEGATIVE_CONTEXT_WORDS = "version|build|isbn|sku|serial|order|invoice|tracking|dummy"
MIN_SCORE = 50


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def is_ip_address(value: Column) -> Column:
    """Check that every octet of a candidate IPv4 address is at most 255."""
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def is_card_number(value: Column) -> Column:
    """Check that ``value`` has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        checksum = array_sum(transform(split(reverse(digits), ""), luhn_term))
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid)


def is_phone_number(value: Column) -> Column:
    """Check that ``value`` has 9 to 15 digits."""
    return length(_extract_digits(value)).between(9, 15)


def is_bank_account(value: Column) -> Column:
    """Check that an IBAN has a valid length and passes the mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(rotated).between(15, 34) & (remainder == 1)


def is_social_security_number(value: Column) -> Column:
    """Check that the area, group and serial numbers are valid for a US SSN."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A match of ``pattern`` that passes ``is_valid`` gets a base ``score`` out of 100, boosted if any
    of ``context_words`` is nearby. Texts that do not contain the character ``needs`` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: int
    context_words: str
    needs: str = ""


PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|teléfono|téléphone"
)

# Possessive quantifiers and lookbehinds do not change what these patterns match. They keep Java's
# regex matching linear-time and prevent stack overflows on very long runs of letters or digits.
# These base scores are high enough that the context penalty cannot drop them below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        85,
        "e-?mail|mail|contact|correo|courriel",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        is_ip_address,
        70,
        "ip|host|client",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        80,
        "card|visa|mastercard|amex|credit|karte|tarjeta|carte",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        70,
        PHONE_CONTEXT_WORDS,
        needs="+",
    ),
)

# A valid IBAN reaches MIN_SCORE unless penalized by its context; the other two need context words.
SCORED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        is_bank_account,
        65,
        "iban|account|bank|konto|cuenta|compte",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        35,
        "ssn|social security|taxpayer",
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9][ .-].)"
        r"(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
        is_phone_number,
        30,
        PHONE_CONTEXT_WORDS,
    ),
)

ALL_RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + SCORED_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    kinds: Sequence[Recognizer] = ALL_RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column listing the PII in each row's ``text``, ordered by kind and then start.

    Each span has a ``kind``, a ``score``, a ``start`` and exclusive ``end`` in code points, and the
    UTF-8 offsets ``byte_start`` and ``byte_end``. Matches of one kind are leftmost and
    non-overlapping, and a match that fails validation is not retried. Different kinds may overlap.

    Null or empty text has no spans, and long text is never truncated. Rows are scanned
    independently, including duplicates. Other columns are preserved; an existing ``spans`` is replaced.
    """
    return docs.withColumn(
        "spans", _detect_spans(empty_if_null("text"), kinds, min_score)
    )


def mask_personal_data(
    docs: DataFrame,
    kinds: Sequence[Recognizer] = ALL_RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace the PII that :func:`find_personal_data` finds in ``text`` with placeholders like ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the span that starts first. Texts
    without spans, including nulls, and all other columns are unchanged.
    """
    text = col("text")

    def apply_mask(spans: Column) -> Column:
        return when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text)

    return docs.withColumn(
        "text", let(_detect_spans(empty_if_null(text), kinds, min_score), apply_mask)
    )


def _detect_spans(text: Column, kinds: Sequence[Recognizer], min_score: int) -> Column:
    spans = concat(
        *(
            coalesce(_find_valid_matches(text, recognizer), array())
            for recognizer in kinds
        )
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def _find_valid_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return the spans of one recognizer's valid matches, or null if its pattern does not match.

    Offsets and context are both derived from the gaps between matches, which avoids rescanning the
    text for every match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = transform(
                matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
            )
            return prefix_scan(lengths, operator.add)

        def build_span(end: Column, i: Column) -> Column:
            match = matches[i]
            span = struct(
                lit(recognizer.kind).alias("kind"),
                (end["chars"] - length(match)).alias("start"),
                end["chars"].alias("end"),
                (end["bytes"] - octet_length(match)).alias("byte_start"),
                end["bytes"].alias("byte_end"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(recognizer.is_valid(match), span)

        match_ends = zip_with(
            end_offsets(length),
            end_offsets(octet_length),
            lambda char_end, byte_end: struct(
                char_end.alias("chars"), byte_end.alias("bytes")
            ),
        )
        return F.filter(
            transform(match_ends, build_span), lambda span: span.isNotNull()
        )

    def spans_or_null(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans)

    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return when(text.contains(recognizer.needs), let(candidates, spans_or_null))


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(CONTEXT_BEFORE)), left(after, lit(CONTEXT_AFTER))
    )

    def has_any(words: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    score = (
        recognizer.score
        + CONTEXT_BONUS * has_any(recognizer.context_words)
        - CONTEXT_PENALTY * has_any(NEGATIVE_CONTEXT_WORDS)
    )
    return least(score, lit(100))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask one or more spans in ``text``, slicing it as bytes for constant-time offset lookups."""

    def build_masked_text(inputs: Column) -> Column:
        text_bytes = inputs["raw"]
        sorted_spans = inputs["ordered"]
        max_ends = inputs["reach"]

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap = substring(text_bytes, prev_end + 1, span["start"] - prev_end).cast(
                "string"
            )
            return when(span["start"] >= prev_end, concat(gap, span["marker"]))

        suffix = substr(text_bytes, element_at(max_ends, -1) + 1).cast("string")
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def build_mask_inputs(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        text_bytes = text.cast("binary")
        return struct(
            text_bytes.alias("raw"),
            sorted_spans.alias("ordered"),
            max_ends.alias("reach"),
        )

    def to_byte_span(span: Column) -> Column:
        placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
        return struct(
            span["byte_start"].alias("start"),
            span["byte_end"].alias("end"),
            placeholder.alias("marker"),
        )

    return let(
        let(sort_array(transform(spans, to_byte_span)), build_mask_inputs),
        build_masked_text,
    )
