"""A log-structured index of sparse suffix arrays.

Each entry is a sampled suffix and represents the run of ``windows``, beginning at ``start``, that
selected it as their anchor. Entries are sorted by ``head`` (the suffix's leading bytes), then by
``context`` (a digest of the text spanned by its windows), then by position in the corpus. All
fields are big-endian, so sorting the raw bytes gives the same order. If the anchor is longer than
the head, the head ends with a digest of the full anchor.
"""

import numpy as np

from flightmill.llm import arrays

HEAD_BYTES = 24
FIELDS_DTYPE = np.dtype(
    [
        ("head", f"S{HEAD_BYTES}"),
        ("context", ">u8"),
        ("document", ">u8"),
        ("block", ">u4"),
        ("start", ">u4"),
        ("windows", ">u2"),
    ]
)
ENTRY_DTYPE = np.dtype(f"S{FIELDS_DTYPE.itemsize}")
CONTENT_DTYPE = np.dtype(f"S{HEAD_BYTES + 8}")


class SuffixFamily:
    """Sorted levels of decreasing size that hold the earliest entry per (head, context) key.

    With n entries there are at most log n levels, and each entry is merged at most log n times.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []
        self._repeats = [np.empty(0, ENTRY_DTYPE)]

    def add(self, entries: np.ndarray) -> None:
        """Sort a batch, deduplicate it against each level, and merge levels of equal size class."""
        batch = np.sort(entries, kind="stable")
        is_first = arrays.run_start_mask(batch.astype(CONTENT_DTYPE))
        self._repeats.append(batch[~is_first])
        batch = batch[is_first]
        for level in self.levels:
            batch = self._scan(batch, level)
        while (
            self.levels and len(self.levels[-1]).bit_length() <= len(batch).bit_length()
        ):
            batch = _merge_levels([self.levels.pop(), batch])
        if len(batch):
            self.levels.append(batch)

    def repeats(self) -> np.ndarray:
        """Return the entries that duplicate an earlier entry's key, as a structured array."""
        return np.concatenate(self._repeats).view(FIELDS_DTYPE)

    def earliest(self) -> np.ndarray:
        """Return the earliest entry for each key, as a single sorted structured array."""
        return _merge_levels([np.empty(0, ENTRY_DTYPE), *self.levels]).view(
            FIELDS_DTYPE
        )

    def _scan(self, batch: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Return the entries of ``batch`` whose key is not in ``level``.

        On a match the level keeps the earlier entry, so batches can arrive in any order.
        """
        keys = batch.astype(CONTENT_DTYPE)
        positions = np.minimum(np.searchsorted(level, keys), len(level) - 1)
        matched = level[positions].astype(CONTENT_DTYPE) == keys
        old = level[positions[matched]]
        new = batch[matched]
        level[positions[matched]] = np.where(new < old, new, old)
        self._repeats.append(np.where(new < old, old, new))
        return batch[~matched]


def _merge_levels(levels: list[np.ndarray]) -> np.ndarray:
    """Merge sorted levels. The stable sort detects presorted runs and only has to merge them."""
    return np.sort(np.concatenate(levels), kind="stable")
