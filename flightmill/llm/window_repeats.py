"""Find duplicate windows in a corpus using two 64-bit digests per window.

One digest is the shard key and the other is compared within the shard. This bounds the comparisons
per window, so its false positive probability stays near 1e-13 regardless of corpus size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightmill.llm import arrays
from flightmill.llm.blocks import Block, handle_requests, pack_messages

REPEATED_WINDOWS_TOPIC = 1
POSITION_DTYPE = np.dtype("<u4")
WINDOW_DTYPE = np.dtype([("digest", "<u8"), ("position", POSITION_DTYPE)])
ORDERED_WINDOW_DTYPE = np.dtype([*WINDOW_DTYPE.descr, ("identity", "<i8")])


def request_window_matches(
    block: Block,
    positions: np.ndarray,
    digests: np.ndarray,
    doc_keys: np.ndarray | None = None,
) -> pa.Table:
    """Resolve duplicates within a block and build a shard lookup request per distinct window.

    ``positions`` must be ascending. If ``doc_keys`` (each window's document sort key) is given, the
    requests are for :func:`find_later_occurrences`; otherwise, for :func:`find_repeated_windows`.
    """
    order = np.argsort(digests[0], kind="stable")
    sorted_digests = digests[0][order]
    is_first = arrays.run_start_mask(sorted_digests)
    is_duplicate = (
        arrays.adjacent_duplicate_mask(sorted_digests)
        if doc_keys is None
        else ~is_first
    )
    distinct = np.sort(order[is_first])
    requests = np.empty(
        len(distinct), WINDOW_DTYPE if doc_keys is None else ORDERED_WINDOW_DTYPE
    )
    requests["digest"], requests["position"] = digests[0][distinct], positions[distinct]
    if doc_keys is not None:
        requests["identity"] = doc_keys[distinct]
    local_matches = np.sort(positions[order[is_duplicate]]).astype(POSITION_DTYPE)
    return pa.concat_tables(
        [
            block.ask(requests, digests[1][distinct]),
            block.note(REPEATED_WINDOWS_TOPIC, local_matches),
        ]
    )


def find_repeated_windows(requests: DataFrame) -> DataFrame:
    """Return responses listing every occurrence of each duplicated window."""

    def handle_shard(shard: int, windows: np.ndarray, senders: np.ndarray) -> pa.Table:
        duplicates = _find_duplicate_indices(windows)
        return pack_messages(
            shard,
            REPEATED_WINDOWS_TOPIC,
            windows["position"][duplicates],
            senders[duplicates],
        )

    return handle_requests(requests, WINDOW_DTYPE, handle_shard)


def find_later_occurrences(requests: DataFrame) -> DataFrame:
    """Return responses listing every occurrence of each window except the earliest."""

    def handle_shard(shard: int, windows: np.ndarray, senders: np.ndarray) -> pa.Table:
        duplicates = _find_duplicate_indices(windows)
        order = duplicates[
            np.lexsort([windows["identity"][duplicates], windows["digest"][duplicates]])
        ]
        later = order[~arrays.run_start_mask(windows["digest"][order])]
        return pack_messages(
            shard, REPEATED_WINDOWS_TOPIC, windows["position"][later], senders[later]
        )

    return handle_requests(requests, ORDERED_WINDOW_DTYPE, handle_shard)


def get_matched_positions(block: Block) -> np.ndarray:
    """Return the positions of the block's matched windows, unordered and possibly duplicated."""
    return block.received(REPEATED_WINDOWS_TOPIC, POSITION_DTYPE).astype(np.int64)


def _find_duplicate_indices(windows: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the windows whose digest is not unique."""
    digests = np.ascontiguousarray(windows["digest"])
    order = np.argsort(digests)
    return np.sort(order[arrays.adjacent_duplicate_mask(digests[order])])
