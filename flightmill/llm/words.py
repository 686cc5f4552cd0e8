"""Split text into words on ASCII whitespace and dictionary-encode them."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flightmill.llm import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts, where ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on whitespace and encode the words. Texts must not be null."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> Self:
        """Encode texts that are already split into words, dropping empty strings."""
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = (
            words if is_nonempty.all() else words.filter(is_nonempty)
        ).dictionary_encode()
        offsets = arrays.lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> list[str]:
        """Return the distinct words as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return arrays.segment_sums(word_values[self.codes], self.offsets)

    def digests(self) -> np.ndarray:
        """Return two independent 64-bit digests per word, with shape ``(2, n_words)``."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        table = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, word_bytes)), "<u8")
        return np.take(table.reshape(-1, 2).T, self.codes, axis=1)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, joined by single spaces."""
        offsets = pa.array(arrays.lengths_to_offsets(mask)[self.offsets], pa.int32())
        words = self.distinct.cast(pa.string()).take(self.codes[mask])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
