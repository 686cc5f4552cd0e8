"""Remove duplicate passages from a corpus by iteratively doubling the match length.

A window can only be a duplicate if all of its substrings are. Each window selects one short probe,
and only duplicated probes are doubled in length and looked up again, until they span the window or
no candidates remain. Probes are content-defined (minimizers): identical windows select the same
probe, so no duplicate is missed, and adjacent windows share probes, so the first level looks up
about one position in fourteen. Later levels only read documents that still have candidates.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flightmill.llm import arrays
from flightmill.llm.blocks import Block, PartitionedCorpus
from flightmill.llm.window_repeats import (
    get_matched_positions,
    request_window_matches,
    find_repeated_windows,
)
from flightmill.llm.words import EncodedWords

WINDOW_WORDS = 35
FIRST_PROBE_WORDS = 9

RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, first_probe: int = FIRST_PROBE_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including the first, and matching uses the original input. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single
    spaces. ``first_probe`` is the initial probe length and only affects performance.

    Null or empty text has no words, and text is never truncated. Each row is a separate document
    regardless of its id, so duplicate rows match each other and both lose their text. Other columns
    are ignored, and empty input produces an empty result.
    """
    lengths = [min(first_probe, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    corpus, matches = PartitionedCorpus.of(docs), None
    for level in range(1, len(lengths) + 1):
        probes = corpus.apply(
            partial(_request_probe_matches, window, lengths[:level]), matches
        )
        matches = find_repeated_windows(probes)
    return corpus.apply(partial(_cut, window), matches, returns=RESULT_SCHEMA)


@dataclass(frozen=True)
class _TokenizedBlock:
    """The words of selected documents in a block, with a mask of matched probe positions.

    A word's address is its document's byte offset in the block plus its index in the document,
    so it is stable regardless of which other documents are selected.
    """

    words: EncodedWords
    addresses: np.ndarray
    survived: np.ndarray

    @classmethod
    def of(cls, block: Block, only_candidates: bool) -> Self:
        byte_offsets = arrays.lengths_to_offsets(
            pc.binary_length(block.texts).to_numpy()
        )
        is_matched = np.zeros(byte_offsets[-1], bool)
        is_matched[get_matched_positions(block)] = True
        selected = np.arange(len(block.texts))
        if only_candidates:
            selected = np.flatnonzero(
                np.diff(np.searchsorted(np.flatnonzero(is_matched), byte_offsets))
            )
        words = EncodedWords.of(block.texts.take(selected))
        addresses = arrays.expand_ranges(byte_offsets[selected], words.counts())
        return cls(words, addresses, is_matched[addresses])


def _request_probe_matches(window: int, lengths: list[int], block: Block) -> pa.Table:
    """Build lookup requests for probes of ``lengths[-1]`` words that matched at earlier levels."""
    tokenized = _TokenizedBlock.of(block, only_candidates=len(lengths) > 1)
    word_digests = tokenized.words.digests()
    starts = np.flatnonzero(
        arrays.valid_window_start_mask(tokenized.words.offsets, window)
    )
    initial_digests = arrays.window_digests(word_digests[0], lengths[0])
    probes = arrays.sliding_argmin(initial_digests, window - lengths[0] + 1)[starts]
    for prev_length, length in pairwise(lengths):
        if length == lengths[-1]:
            is_candidate = tokenized.survived[probes]
            starts, probes = starts[is_candidate], probes[is_candidate]
        # Extend each probe to the right, or to the left if it would overrun its window.
        extended_left = np.maximum(starts, probes - (length - prev_length))
        probes = np.where(probes + length <= starts + window, probes, extended_left)
    probes = np.flatnonzero(np.bincount(probes))
    digests = [
        arrays.window_digests(word_digests[lane], lengths[-1], lane)[probes]
        for lane in (0, 1)
    ]
    return request_window_matches(block, tokenized.addresses[probes], np.array(digests))


def _cut(window: int, block: Block) -> pa.Table:
    tokenized = _TokenizedBlock.of(block, only_candidates=False)
    words = tokenized.words
    is_removed = arrays.window_coverage_mask(tokenized.survived, window)
    n_removed = arrays.segment_sums(is_removed, words.offsets)
    texts = words.joined(~is_removed)
    return pa.table(
        [block.doc_ids, words.counts(), n_removed, texts], schema=RESULT_SCHEMA
    )
