"""Document fingerprints that ignore paragraph order and support incremental updates.

Each paragraph is hashed to a vector of 64 lanes, and a fingerprint is the sum of these vectors
modulo 2**32. Fingerprints are therefore additive, and a paragraph can be inserted or deleted
without rehashing the rest of the document. A paragraph is a non-empty line.

Lane values are small and zero-centered, so the vectors of different paragraphs are nearly
orthogonal. The dot product of two fingerprints therefore estimates how many paragraphs they share.
Equality checks are safe against accidental collisions, but not against adversarial ones.

All operations use built-in Spark functions and run row by row, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    flatten,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    shiftright,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from flightmill.llm.expressions import array_sum, let
from flightmill.llm.texts import empty_if_null

NUM_LANES = 64
MODULUS = 1 << 32
HEX_DIGITS = 8


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``.

    Null or empty text has an all-zero fingerprint, and text is never truncated. Duplicate rows get
    identical fingerprints. Other columns are preserved; an existing ``fingerprint`` column is
    overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def fingerprint(text: Column) -> Column:
    """Return the fingerprint of ``text`` as an array of lanes."""
    return add_paragraphs(array_repeat(lit(0).cast("long"), NUM_LANES), text)


def add_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after adding the text ``paragraphs`` to the document."""
    return _accumulate(lanes, paragraphs, sign=1)


def delete(lanes: Column, paragraphs: Column) -> Column:
    """Return the updated fingerprint after removing the text ``paragraphs`` from the document."""
    return _accumulate(lanes, paragraphs, sign=-1)


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the combined paragraphs of two documents."""
    return zip_with(left, right, lambda x, y: (x + y) % MODULUS)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of shared paragraphs, from 0 to 1. Only equal fingerprints score 1."""

    def to_signed(lane: Column) -> Column:
        return ((lane + MODULUS // 2) % MODULUS - MODULUS // 2).cast("double")

    def estimate_jaccard(terms: Column) -> Column:
        dot_product = greatest(array_sum(terms["product"], "double"), lit(0.0))
        squared_distance = array_sum(terms["distance"], "double")
        return coalesce(
            try_divide(dot_product, dot_product + squared_distance), lit(1.0)
        )

    def compare_lanes(x: Column, y: Column) -> Column:
        return struct(
            (to_signed(x) * to_signed(y)).alias("product"),
            F.pow(to_signed(x) - to_signed(y), 2).alias("distance"),
        )

    return let(
        zip_with(left, right, compare_lanes),
        lambda terms: when(terms.isNotNull(), estimate_jaccard(terms)),
    )


def to_hex(lanes: Column) -> Column:
    """Serialize a fingerprint as a lowercase hex string."""
    hex_lanes = transform(lanes, lambda lane: lpad(F.hex(lane), HEX_DIGITS, "0"))
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    """Parse a fingerprint serialized by :func:`to_hex`."""
    return _hex_to_uint32_array(hex_string, NUM_LANES)


def _hex_to_uint32_array(hex_string: Column, count: int) -> Column:
    """Parse the first ``count`` unsigned 32-bit integers from a hex string."""

    def parse(digits: Column) -> Column:
        starts = lit(list(range(1, count * HEX_DIGITS, HEX_DIGITS)))
        return transform(
            starts,
            lambda start: conv(substring(digits, start, HEX_DIGITS), 16, 10).cast(
                "long"
            ),
        )

    return let(hex_string, parse)


def _accumulate(lanes: Column, text: Column, sign: int) -> Column:
    """Add or subtract each paragraph's SHA-512 bytes, mapped to odd integers in [-255, 255]."""

    def unpack_bytes(value: Column) -> Column:
        return array(
            *(shiftright(value, shift).bitwiseAND(255) for shift in (24, 16, 8, 0))
        )

    def update_lanes(acc: Column, paragraph: Column) -> Column:
        digest = flatten(
            transform(
                _hex_to_uint32_array(sha2(paragraph, 512), NUM_LANES // 4), unpack_bytes
            )
        )
        return zip_with(
            acc, digest, lambda lane, byte: lane + 2 * sign * byte - 255 * sign
        )

    paragraphs = array_remove(split(empty_if_null(text), "\n"), "")
    return transform(
        aggregate(paragraphs, lanes, update_lanes), lambda lane: pmod(lane, MODULUS)
    )
