"""Quality rules: repetition counts, and bands for how well a text may compress.

Prose compresses within a narrow band that depends on its length. Templates and padding fall below
it; encoded blobs and noise lie above it. Chunks are judged too, because a text that is half padding
and half noise looks ordinary as a whole.

The default bands are wide enough for any prose. Where some documents are known to be good, the
floors can be fitted to them, which also catches text that is only diluted, say by markup symbols.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log2, octet_length, percentile, struct

from flightmill.llm import arrays
from flightmill.llm.texts import empty_if_null, with_computed_columns
from flightmill.llm.words import SYMBOL_PATTERN, EncodedWords

COMPRESSION_LEVEL = 3

# By length in bytes: the least compressed bytes per character, and the most per byte. Measured
# so, neither limit turns against scripts with several bytes per character. Limits between two
# lengths are interpolated on a logarithmic scale.
PROSE_BANDS = (
    (64, 0.60, 1.30),
    (256, 0.50, 1.05),
    (1_024, 0.43, 0.82),
    (4_096, 0.38, 0.68),
    (16_384, 0.34, 0.64),
    (65_536, 0.30, 0.62),
    (1_048_576, 0.24, 0.60),
)

# A fitted floor stays below the trusted documents of its length by the first share, plus the second
# over the root of their number: a few documents say little about how low good ones can go.
FLOOR_MARGIN = 0.01
SAMPLE_MARGIN = 0.15
FITTED_LENGTHS = tuple(1 << doublings for doublings in range(32))

# How many times its floor a text needs when compressed.
HEADROOM_SCHEMA = pa.schema({"headroom": pa.float64()})
SIGNALS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "reject_reason": pa.string(),
        "compression_ratio": pa.float64(),
    }
)


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 2_048
    max_odd_chunk_percent: int = 30

    def band(self, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The floor and the ceiling for texts of ``size`` bytes."""
        lengths, floors, ceilings = zip(*self.bands)
        at, known = np.log1p(size), np.log1p(lengths)
        return np.interp(at, known, floors), np.interp(at, known, ceilings)


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the ``SIGNALS`` of each row's ``text``, without a shuffle.

    ``word_chars`` counts code points in words, ``n_dup_lines`` lines with a word that equal an
    earlier line, and ``n_repeat_words`` words inside a window that the text has more than once.
    ``reject_reason`` is the first that holds of ``too_short``, ``repeated_words`` (these two set
    ``base_failed``), ``repetitive``, ``incompressible`` and ``odd_chunks``; null if ``kept``.

    A null text is empty, hence too short, with a ratio of 0. Texts of any length are read whole.
    Every row is judged alone, repeated or not. Other columns are passed on, unless they are named
    like a signal, which replaces them.
    """
    return _with_signals(docs, col("text"), rules)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns as they were."""
    rows = docs.select(struct("*").alias("row"))
    judged = _with_signals(rows, col("row.text"), rules)
    return judged.filter("kept").select("row.*")


def fit_compression_floors(
    docs: DataFrame,
    trusted: DataFrame,
    rules: QualityRules = QualityRules(),
    loss: float = 0.002,
) -> QualityRules:
    """``rules`` with floors raised towards the ``docs`` whose ``doc_id`` is in ``trusted``.

    For each doubling of length, the floor ends a margin below all but the share ``loss`` of those
    documents. All of them count, and no text is shuffled. No floor is lowered, and ceilings stay,
    since names and numbers make good text compress worse.

    Null ids, null and empty texts, and texts already below their floor are passed over. Repeated
    rows of ``docs`` each count. A length without trusted documents keeps its floor, so empty tables
    leave the limits as they were. Other columns are ignored.
    """
    doublings = F.round(log2(octet_length("text"))).alias("doublings")
    measured = with_computed_columns(
        docs.select("doc_id", "text"),
        empty_if_null("text"),
        lambda: _QualityEvaluator(rules).headroom,
        HEADROOM_SCHEMA,
    )
    # Rounding leaves few distinct values, so the exact percentile is a small histogram.
    by_length = (
        measured.filter(col("headroom") >= 1)
        .select("doc_id", doublings, F.round("headroom", 3).alias("headroom"))
        .join(trusted.select("doc_id").hint("merge"), "doc_id", "left_semi")
        .groupBy("doublings")
        .agg(percentile("headroom", loss), F.count("*"))
    )
    lifts = {
        int(doublings): max(
            1.0, lowest * (1 - FLOOR_MARGIN - SAMPLE_MARGIN / math.sqrt(count))
        )
        for doublings, lowest, count in by_length.collect()
    }
    bands = []
    for length in sorted({*FITTED_LENGTHS, *(length for length, _, _ in rules.bands)}):
        floor, ceiling = map(float, rules.band(length))
        bands.append(
            (length, floor * lifts.get(round(math.log2(max(length, 1))), 1.0), ceiling)
        )
    return replace(rules, bands=tuple(bands))


def _with_signals(frame: DataFrame, text: Column, rules: QualityRules) -> DataFrame:
    return with_computed_columns(
        frame,
        empty_if_null(text),
        lambda: _QualityEvaluator(rules).signals,
        SIGNALS_SCHEMA,
    )


class _QualityEvaluator:
    """Applies the rules within one task."""

    def __init__(self, rules: QualityRules) -> None:
        self.rules = rules
        self.compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
        self.chunk_band = rules.band(rules.chunk_bytes)

    def packed_sizes(self, encoded: list[bytes]) -> np.ndarray:
        return np.array([len(self.compress(text)) if text else 0 for text in encoded])

    def headroom(self, texts: pa.Array) -> dict[str, np.ndarray]:
        floor, _ = self.rules.band(pc.binary_length(texts).to_numpy())
        least = np.maximum(floor * pc.utf8_length(texts).to_numpy(), 1)
        return {
            "headroom": self.packed_sizes(texts.cast(pa.large_binary()).to_pylist())
            / least
        }

    def signals(self, texts: pa.Array) -> dict[str, np.ndarray | list]:
        rules, words = self.rules, EncodedWords.of(texts)
        n_words = words.counts()
        n_repeat_words = _count_repeated_ngram_words(words, rules.repeat_window)
        encoded = texts.cast(pa.large_binary()).to_pylist()
        size = pc.binary_length(texts).to_numpy()
        packed = self.packed_sizes(encoded)
        floor, ceiling = rules.band(size)
        faults = {
            "too_short": n_words < rules.min_words,
            "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
            "repetitive": packed < floor * pc.utf8_length(texts).to_numpy(),
            "incompressible": packed > ceiling * size,
            "odd_chunks": np.array([self.has_odd_chunks(text) for text in encoded]),
        }
        return {
            "n_words": n_words,
            "word_chars": words.totals(pc.utf8_length(words.distinct).to_numpy()),
            "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).to_numpy(),
            "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
            "n_repeat_words": n_repeat_words,
            "base_failed": faults["too_short"] | faults["repeated_words"],
            "kept": ~np.any(list(faults.values()), axis=0),
            "reject_reason": np.select(list(faults.values()), list(faults), None),
            "compression_ratio": packed / np.maximum(size, 1),
        }

    def has_odd_chunks(self, text: bytes) -> bool:
        """Whether too many chunks leave the band. The last one is moved back to be full."""
        size, (floor, ceiling) = self.rules.chunk_bytes, self.chunk_band
        if len(text) <= size:
            return False
        starts = [*range(0, len(text) - size, size), len(text) - size]
        odd = 0
        for start in starts:
            chunk = text[start : start + size]
            characters = len(chunk.decode(errors="ignore"))
            odd += not floor * characters <= len(self.compress(chunk)) <= ceiling * size
        return 100 * odd > self.rules.max_odd_chunk_percent * len(starts)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: EncodedWords, width: int) -> np.ndarray:
    """For each text, how many words lie in a window of ``width`` that it has more than once."""
    word_in_text = (arrays.segment_ids(words.offsets) << 32 | words.codes).view(
        np.uint64
    )
    starts = np.flatnonzero(arrays.valid_window_start_mask(words.offsets, width))
    digests = arrays.window_digests(arrays.mix64(word_in_text), width)[starts]
    order = np.argsort(digests)
    repeated = np.zeros(len(words.codes), bool)
    repeated[starts[order[arrays.adjacent_duplicate_mask(digests[order])]]] = True
    return arrays.segment_sums(
        arrays.window_coverage_mask(repeated, width), words.offsets
    )
