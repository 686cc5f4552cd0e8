"""Deduplicate byte substrings in a corpus with sparse suffix arrays, keeping the first occurrence.

Each window of the minimum match length selects, by content, one suffix that starts inside it.
Identical windows select the same suffix, so indexing only those (about one in 39) misses no match.

1. Build a suffix array for each batch of text and add it to the block's :class:`SuffixFamily`.
2. Partition the blocks' arrays into shards by head (the suffix's leading bytes) and compare them
   within each shard. An entry with the same head and context as an earlier one is a full duplicate.
3. Entries with the same head but different contexts are near a match boundary. Reindex their
   windows with anchors that span most of a window to narrow down the boundaries.
4. Compare the few unresolved windows individually to find the exact byte of each boundary.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightmill.llm import arrays
from flightmill.llm.blocks import (
    Block,
    PartitionedCorpus,
    handle_requests,
    pack_messages,
)
from flightmill.llm.suffix_family import (
    ENTRY_DTYPE,
    FIELDS_DTYPE,
    HEAD_BYTES,
    SuffixFamily,
)
from flightmill.llm.window_repeats import (
    REPEATED_WINDOWS_TOPIC,
    get_matched_positions,
    request_window_matches,
    find_later_occurrences,
)

MIN_BYTES = 100
BATCH_BYTES = 256 << 10
BATCH_ENTRIES = 16 << 10
MIN_BYTES_LIMIT = 65_535
LONG_ANCHOR_SHARE = 0.82

REPEATED_RUNS = REPEATED_WINDOWS_TOPIC + 1
EDGE_RUNS = REPEATED_WINDOWS_TOPIC + 2
RUN_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u2")])
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def remove_earlier_strings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches never cross document
    boundaries, may overlap, and are found in the original input. Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, the removed byte ``spans``, and the ``kept`` bytes, which may start or end in
    the middle of a multi-byte character.

    Null text is treated as empty, and text is never truncated. Rows with the same id are separate
    documents in a deterministic order, so one copy of a duplicate row keeps its text; null ids sort
    last. Other columns are ignored, and empty input produces an empty result.
    """
    if not HEAD_BYTES <= min_bytes <= MIN_BYTES_LIMIT:
        raise ValueError(
            f"min_bytes must be between {HEAD_BYTES} and {MIN_BYTES_LIMIT}"
        )
    corpus, matches = PartitionedCorpus.of(docs), None
    for anchor in sorted(
        {HEAD_BYTES, max(HEAD_BYTES, round(LONG_ANCHOR_SHARE * min_bytes))}
    ):
        entries = corpus.apply(partial(_index_block, min_bytes, anchor), matches)
        matches = handle_requests(entries, ENTRY_DTYPE, _scan_shard)
    duplicates = find_later_occurrences(
        corpus.apply(partial(_request_boundary_matches, min_bytes), matches)
    )
    return corpus.apply(partial(_cut, min_bytes), duplicates, returns=RESULT_SCHEMA)


def _index_block(width: int, anchor: int, block: Block) -> pa.Table:
    """Index a block's candidate windows, resolve local duplicates and send the rest to shards."""
    data, offsets = arrays.from_binary(block.texts, np.uint8)
    index = SuffixFamily()
    is_first_pass = anchor == HEAD_BYTES
    is_candidate = (
        arrays.valid_window_start_mask(offsets, width)
        if is_first_pass
        else _edges(block, len(data))
    )
    # Flip the sign bit so that signed ids sort correctly as raw bytes.
    doc_keys = block.identities.view(np.uint64) ^ np.uint64(1 << 63)
    for start in range(0, len(data) - width + 1, BATCH_BYTES):
        text = data[start : start + BATCH_BYTES + width - 1]
        entries = _sample_suffixes(
            text, is_candidate[start : start + BATCH_BYTES], width, anchor
        )
        entries["start"] += start
        entries["block"] = block.number
        entries["document"] = doc_keys[
            np.searchsorted(offsets, entries["start"], "right") - 1
        ]
        index.add(entries.view(ENTRY_DTYPE))

    earliest = index.earliest()
    # However frequent a head is, two contexts are enough for a shard to detect that it has several.
    is_excess = np.zeros(len(earliest), bool)
    is_excess[2:] = earliest["head"][2:] == earliest["head"][:-2]
    requests = earliest.view(ENTRY_DTYPE)[~is_excess]
    shard_keys = _hash_windows(
        requests.view(np.uint8),
        np.arange(len(requests)) * ENTRY_DTYPE.itemsize,
        HEAD_BYTES,
        lane=1,
    )
    return pa.concat_tables(
        [
            block.ask(requests, shard_keys),
            block.note(REPEATED_RUNS, block.received(REPEATED_RUNS, RUN_DTYPE)),
            block.note(REPEATED_RUNS, _entries_to_runs(index.repeats())),
            block.note(EDGE_RUNS, _entries_to_runs(earliest[is_excess])),
        ]
    )


def _sample_suffixes(
    text: np.ndarray, is_candidate: np.ndarray, width: int, anchor: int
) -> np.ndarray:
    """Return one entry per run of candidate windows that select the same ``anchor`` bytes."""
    is_candidate = np.append(
        is_candidate, np.zeros(len(text) - len(is_candidate), bool)
    )
    is_covered = arrays.window_coverage_mask(is_candidate, width)
    text = text[is_covered]
    starts = np.flatnonzero(is_candidate[is_covered])
    anchor_digests = arrays.window_digests(_sliding_uint64_view(text), anchor, reach=8)
    minimizers = arrays.sliding_argmin(anchor_digests, width - anchor + 1)[starts]
    run_starts = np.flatnonzero(
        arrays.run_start_mask(minimizers) | (np.diff(starts, prepend=-1) > 1)
    )
    run_lengths = np.diff(run_starts, append=len(starts))
    suffixes = minimizers[run_starts]

    entries = np.zeros(len(run_starts), FIELDS_DTYPE)
    entries["start"], entries["windows"] = (
        np.flatnonzero(is_candidate)[run_starts],
        run_lengths,
    )
    heads = _sliding_uint64_view(text)[suffixes[:, None] + np.arange(0, HEAD_BYTES, 8)]
    if anchor > HEAD_BYTES:
        heads[:, -1] = anchor_digests[suffixes]
    entries["head"] = heads.view(FIELDS_DTYPE["head"])[:, 0]
    # The first and last windows overlap, so they and the run length determine the whole context.
    first_digests = arrays.mix64(
        _hash_windows(text, starts[run_starts], width) + entries["windows"]
    )
    entries["context"] = first_digests + _hash_windows(
        text, starts[run_starts] + run_lengths - 1, width
    )
    return entries


def _scan_shard(shard: int, entries: np.ndarray, _senders: np.ndarray) -> pa.Table:
    index = SuffixFamily()
    for start in range(0, len(entries), BATCH_ENTRIES):
        index.add(entries[start : start + BATCH_ENTRIES])
    earliest = index.earliest()
    entries_by_topic = {
        REPEATED_RUNS: index.repeats(),
        EDGE_RUNS: earliest[arrays.adjacent_duplicate_mask(earliest["head"])],
    }
    return pa.concat_tables(
        pack_messages(shard, topic, _entries_to_runs(fields), fields["block"])
        for topic, fields in entries_by_topic.items()
    )


def _request_boundary_matches(width: int, block: Block) -> pa.Table:
    data, offsets = arrays.from_binary(block.texts, np.uint8)
    positions = np.flatnonzero(_edges(block, len(data)))
    digests = np.array([_hash_windows(data, positions, width, lane) for lane in (0, 1)])
    doc_keys = np.repeat(block.identities, np.diff(np.searchsorted(positions, offsets)))
    return pa.concat_tables(
        [
            request_window_matches(block, positions, digests, doc_keys),
            block.note(REPEATED_RUNS, block.received(REPEATED_RUNS, RUN_DTYPE)),
        ]
    )


def _cut(width: int, block: Block) -> pa.Table:
    data, offsets = arrays.from_binary(block.texts, np.uint8)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[get_matched_positions(block)] = True
    runs = block.received(REPEATED_RUNS, RUN_DTYPE)
    is_duplicate[runs["start"]] = is_duplicate[runs["start"] + runs["windows"] - 1] = (
        True
    )
    is_removed = arrays.window_coverage_mask(is_duplicate, width)

    continues_span = np.zeros(len(data) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[arrays.segment_ids(span_offsets)]
    spans = pa.ListArray.from_arrays(
        pa.array(span_offsets, pa.int32()),
        pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], type=SPAN_TYPE
        ),
    )
    n_bytes = np.diff(offsets)
    n_removed = arrays.segment_sums(ends - starts, span_offsets)
    kept_bytes = arrays.to_binary(
        data[~is_removed], arrays.lengths_to_offsets(n_bytes - n_removed)
    )
    return pa.table(
        [block.doc_ids, n_bytes, n_removed, spans, kept_bytes], schema=RESULT_SCHEMA
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))


def _hash_windows(
    data: np.ndarray, starts: np.ndarray, width: int, lane: int = 0
) -> np.ndarray:
    """Hash the ``width`` bytes at each offset in ``starts``."""
    chunks = _sliding_uint64_view(data)
    digests = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        digests = arrays.mix64(digests + chunks[offset:][starts], lane)
    return digests


def _entries_to_runs(entries: np.ndarray) -> np.ndarray:
    return entries[["start", "windows"]].astype(RUN_DTYPE)


def _edges(block: Block, size: int) -> np.ndarray:
    """Return a mask of the windows left unresolved by the previous scan."""
    runs = block.received(EDGE_RUNS, RUN_DTYPE)
    mask = np.zeros(size, bool)
    mask[
        arrays.expand_ranges(
            runs["start"].astype(np.int64), runs["windows"].astype(np.int64)
        )
    ] = True
    return mask
