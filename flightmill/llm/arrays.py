"""Vectorized operations on ragged arrays: flat values split into segments by ``offsets``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd 64-bit multipliers. Each defines an independent hash function.
HASH_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def adjacent_duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that equal an adjacent element."""
    equals_previous = ~run_start_mask(values)
    return equals_previous | np.roll(equals_previous, -1)


def window_coverage_mask(start_mask: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the elements covered by any window that starts at a flagged position."""
    covered, span = start_mask.copy(), 1
    while span < window_size:
        step = min(span, window_size - span)
        covered[step:] |= covered[:-step]
        span += step
    return covered


def valid_window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of positions where a window can start without crossing a segment boundary."""
    is_valid_start = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    is_valid_start[expand_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid_start


def mix64(values: np.ndarray, hash_index: int = 0) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every output bit depends on all input bits."""
    mixed = values * HASH_MULTIPLIERS[hash_index]
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIERS[hash_index]
    return mixed


def window_digests(
    values: np.ndarray, window_size: int, hash_index: int = 0, reach: int = 1
) -> np.ndarray:
    """Compute a 64-bit digest per sliding window, from digests of windows of size ``reach``."""
    while reach < window_size:
        step = min(reach, window_size - reach)
        values = mix64(mix64(values[:-step], hash_index) + values[step:], hash_index)
        reach += step
    return values


def sliding_argmin(digests: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum digest in each sliding window, taking the first on a tie.

    The selection depends only on the window's content, so identical windows select the same
    minimizer wherever they occur, and adjacent windows usually share one.
    """
    minima = (digests & ~LOW_32_BITS_MASK) | np.arange(len(digests), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & LOW_32_BITS_MASK).view(np.int64)


def to_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment as one value of an Arrow binary array."""
    offsets_buffer = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode Arrow string or binary values into a flat ``dtype`` array and its segment offsets."""
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of Arrow strings and their segment offsets."""
    utf8_bytes, _ = from_binary(texts, np.dtype(np.uint8))
    points = np.frombuffer(utf8_bytes.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())
