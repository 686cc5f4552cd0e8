"""Build a sparse document-shingle matrix and multiply its row blocks to find similar documents.

Each row lists 64-bit digests of a document's word shingles, rarest first. Shingles unique to one
document cannot contribute to an overlap and are dropped. A row with n shingles needs an overlap of
at least t * n to reach the Jaccard threshold t, so rows with fewer remaining shingles cannot match.
A row's prefix is all but its last t * n - 1 shingles, and any two matching rows must share a
shingle in their prefixes (prefix filtering).
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from flightmill.llm import arrays
from flightmill.llm.blocks import (
    Block,
    PartitionedCorpus,
    handle_requests,
    pack_messages,
)
from flightmill.llm.words import EncodedWords

FREQUENCIES_TOPIC = 1
# Shingles are counted by the low 32 bits of their digest. Collisions only overestimate frequency.
COUNT_DTYPE = np.dtype([("tag", "<u4"), ("documents", "u1")])
# A frequency class is the bit length of the document frequency, so 1 means a single document.
FREQUENCY_CLASS_DTYPE = np.dtype("u1")

COLUMNS_PER_CHUNK = 4_096

MATRIX_ROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "identity": pa.int64(),
        "n_shingles": pa.int64(),
        "content": pa.binary(),
        "row": pa.int64(),
        "shingles": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "lead": pa.int64(),
    }
)
PRODUCT_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "on_left": pa.bool_(),
        "identity": pa.int64(),
        "root": pa.int64(),
        "links": pa.int64(),
    }
)


def build_shingle_matrix(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Build one row per document, with ``n_shingles`` and a digest of its shingle set as ``content``.

    Candidate rows also get a unique ``row`` number, their shared ``shingles``, their ``prefix``, and
    ``lead``, the index where the prefix's highest frequency class starts. Near duplicates usually
    have the same shingle there. Within a block, only one row per distinct set gets these values.
    """
    corpus = PartitionedCorpus.of(docs)
    frequencies = handle_requests(
        corpus.apply(partial(_request_frequencies, width)),
        COUNT_DTYPE,
        _handle_frequency_requests,
    )
    return corpus.apply(
        partial(_build_rows, width, percent), frequencies, returns=MATRIX_ROW_SCHEMA
    )


def multiply_tile(percent: int, tile: pa.Table) -> pa.Table:
    """Match similar rows across a tile's left and right blocks, or within a diagonal tile's block.

    Returns each matched row with ``root``, the minimum identity in its connected component within
    this tile, and ``links``, the sum of its neighbors' ``copies``. The pairs are never shuffled.
    """
    on_left = tile["on_left"].to_numpy()
    is_diagonal = tile["left"][0] == tile["right"][0]
    left = np.flatnonzero(on_left)
    right = left if is_diagonal else np.flatnonzero(~on_left)
    overlaps = _count_overlaps(
        *arrays.from_binary(tile["shingles"], np.int64), left, right
    )
    sizes = tile["n_shingles"].to_numpy()
    is_match = (100 + percent) * overlaps >= percent * np.add.outer(
        sizes[left], sizes[right]
    )
    left_idx, right_idx = np.nonzero(np.triu(is_match, 1) if is_diagonal else is_match)
    src = np.concatenate([left[left_idx], right[right_idx]])
    dst = np.concatenate([right[right_idx], left[left_idx]])

    identities = tile["identity"].to_numpy()
    roots = identities.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    links = np.bincount(src, tile["copies"].to_numpy()[dst], len(tile)).astype(np.int64)
    columns = tile["row"].to_numpy(), on_left, identities, roots, links
    return pa.table([column[links > 0] for column in columns], schema=PRODUCT_SCHEMA)


def _count_overlaps(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shared shingles between ``left`` and ``right`` rows with a column-chunked matrix product."""
    order = np.argsort(shingles)
    entries = order[arrays.adjacent_duplicate_mask(shingles[order])]
    rows = arrays.segment_ids(offsets)[entries]
    columns = np.cumsum(arrays.run_start_mask(shingles[entries])) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    chunk_offsets = arrays.run_offsets(columns // COLUMNS_PER_CHUNK)
    for chunk in map(slice, chunk_offsets, chunk_offsets[1:]):
        chunk_columns = columns[chunk] % COLUMNS_PER_CHUNK
        dense_chunk = np.zeros((len(offsets) - 1, chunk_columns[-1] + 1), np.float32)
        dense_chunk[rows[chunk], chunk_columns] = 1
        overlaps += (dense_chunk[left] @ dense_chunk[right].T).astype(np.int64)
    return overlaps


@dataclass(frozen=True)
class _IncidenceMatrix:
    """A block's sorted distinct shingle digests and its document-shingle entries in COO format."""

    digests: np.ndarray
    documents: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, block: Block, width: int) -> Self:
        words = EncodedWords.of(pc.ascii_lower(block.texts))
        word_counts = words.counts()
        # Right-pad each document so that one with fewer than ``width`` words yields a single shingle.
        padded_offsets = arrays.lengths_to_offsets(word_counts + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[arrays.expand_ranges(padded_offsets[:-1], word_counts)] = (
            words.digests()[0]
        )
        window_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = arrays.expand_ranges(padded_offsets[:-1], window_counts)
        shingles = arrays.window_digests(padded, width)[starts]
        digests, columns = np.unique(shingles, return_inverse=True)
        entries = np.sort(
            arrays.segment_ids(arrays.lengths_to_offsets(window_counts)) << 32 | columns
        )
        entries = entries[arrays.run_start_mask(entries)]
        return cls(digests, entries >> 32, entries & 0xFFFFFFFF)


def _request_frequencies(width: int, block: Block) -> pa.Table:
    incidence = _IncidenceMatrix.of(block, width)
    counts = np.empty(len(incidence.digests), COUNT_DTYPE)
    counts["tag"] = incidence.digests & arrays.LOW_32_BITS_MASK
    counts["documents"] = np.minimum(np.bincount(incidence.columns), 255)
    return block.ask(counts, incidence.digests)


def _handle_frequency_requests(
    shard: int, counts: np.ndarray, senders: np.ndarray
) -> pa.Table:
    """Return the frequency class of each requested shingle, preserving request order."""
    _, shingle_idx = np.unique(counts["tag"], return_inverse=True)
    _, freq_classes = np.frexp(np.bincount(shingle_idx, counts["documents"]))
    return pack_messages(
        shard,
        FREQUENCIES_TOPIC,
        freq_classes.astype(FREQUENCY_CLASS_DTYPE)[shingle_idx],
        senders,
    )


def _build_rows(width: int, percent: int, block: Block) -> pa.Table:
    incidence = _IncidenceMatrix.of(block, width)
    n_docs = len(block.texts)
    freq_classes = block.received(FREQUENCIES_TOPIC, FREQUENCY_CLASS_DTYPE).astype(
        np.int64
    )[incidence.columns]
    entries = np.sort(
        incidence.documents << 40 | freq_classes << 32 | incidence.columns
    )
    shingles = incidence.digests[entries & 0xFFFFFFFF].view(np.int64)
    sizes = np.bincount(incidence.documents, minlength=n_docs)
    offsets = arrays.lengths_to_offsets(sizes)
    content_digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]

    n_shared = np.bincount(incidence.documents[freq_classes > 1], minlength=n_docs)
    min_overlap = np.maximum(-(-percent * sizes // 100), 1)
    is_candidate = np.zeros(n_docs, bool)
    is_candidate[np.unique(np.array(content_digests), return_index=True)[1]] = True
    is_candidate &= n_shared >= min_overlap
    shared_starts = offsets[1:] - n_shared
    shared_lengths = n_shared * is_candidate
    prefix_lengths = (n_shared - min_overlap + 1) * is_candidate

    lead_idx = np.zeros(n_docs, np.int64)
    last_in_prefix = entries[(shared_starts + prefix_lengths - 1)[is_candidate]]
    lead_idx[is_candidate] = (
        np.searchsorted(entries, last_in_prefix >> 32 << 32)
        - shared_starts[is_candidate]
    )
    columns = {
        "doc_id": block.doc_ids,
        "identity": block.identities,
        "n_shingles": sizes,
        "content": content_digests,
        "row": pa.array(block.number << 32 | np.arange(n_docs), mask=~is_candidate),
        "shingles": arrays.to_binary(
            shingles[arrays.expand_ranges(shared_starts, shared_lengths)],
            arrays.lengths_to_offsets(shared_lengths),
        ),
        "prefix": pa.ListArray.from_arrays(
            pa.array(arrays.lengths_to_offsets(prefix_lengths), pa.int32()),
            shingles[arrays.expand_ranges(shared_starts, prefix_lengths)],
            mask=pa.array(~is_candidate),
        ),
        "lead": pa.array(lead_idx, mask=~is_candidate),
    }
    return pa.table(columns, schema=MATRIX_ROW_SCHEMA)
