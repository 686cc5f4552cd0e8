"""Load a BPE vocabulary from the JSON format of the tokenizers library.

Text is split into pieces by the file's own normalizer and pre-tokenizer, so that their Unicode
tables apply. BPE merges are applied to the pieces in :mod:`token_counts` and :mod:`bpe`.
"""

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flightmill.llm import arrays
from flightmill.llm.words import EncodedWords

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_FILE_BYTES = 64 << 20
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

LATIN_CODE_POINTS = range(0x180)
CLOSING_MARKS = ".,;:!?"

# Each per-task word or piece cache is cleared once its keys exceed this many characters in total.
REMEMBERED_CHARACTERS = 1_500_000


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer file, by default ``DEFAULT_TOKENIZER_FILE`` in ``TOKENIZER_DIR``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large to broadcast")
    tokenizer_json = file.read_bytes()
    _check_supported(json.loads(tokenizer_json))
    return spark.sparkContext.broadcast(tokenizer_json)


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported = [name for name in UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    for token in config["added_tokens"]:
        unsupported += [name for name in UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    if model["type"] != "BPE":
        unsupported.append(model["type"])
    if unsupported:
        raise ValueError(f"tokenizers with {', '.join(unsupported)} are not supported")


class Vocabulary:
    """The tokens, merges and pre-tokenization rules of a tokenizer file."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        self.ids: dict[str, int] = model["vocab"]
        self._known = frozenset(self.ids)
        self.merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        pipeline_config = {**config, "model": {**model, "vocab": {}, "merges": []}}
        pipeline = Tokenizer.from_str(
            json.dumps({**pipeline_config, "added_tokens": []})
        )
        self.decoder = pipeline.decoder
        self._normalize = (
            pipeline.normalizer.normalize_str if pipeline.normalizer else str
        )
        self._cut = pipeline.pre_tokenizer.pre_tokenize_str
        self._ignores_spacing = self._cut_text(" a \t\nb ") == ["a", "b"]

        # Most words are letters plus an optional trailing punctuation mark. Precompute the
        # normalized form of each letter and mark to avoid a tokenizer call for every such word.
        samples = {
            c: self._cut_text(f"a{c}a")
            for c in map(chr, LATIN_CODE_POINTS)
            if c.isalpha()
        }
        self._spelling = {
            ord(c): pieces[0][1:-1] for c, pieces in samples.items() if len(pieces) == 1
        }
        self._is_plain = re.compile(f"[{''.join(map(chr, self._spelling))}]+").fullmatch
        self._closings = {mark: self._cut_text(mark) for mark in ["", *CLOSING_MARKS]}
        self._ignores_spacing &= all(
            self._cut_text(f"a{mark}") == ["a", *pieces]
            for mark, pieces in self._closings.items()
        )

    def words(self, texts: pa.Array) -> EncodedWords:
        """Split texts into words that can be tokenized independently of their context.

        If the tokenizer preserves whitespace, each text is treated as a single word.
        """
        if self._ignores_spacing:
            return EncodedWords.of(texts)
        offsets = np.arange(len(texts) + 1, dtype=np.int32)
        return EncodedWords.from_lists(pa.ListArray.from_arrays(offsets, texts))

    def pieces(self, word: str) -> tuple[str | int, ...]:
        """Pre-tokenize a word from :meth:`words` into pieces, returning special tokens as ids.

        Merges never cross piece boundaries.
        """
        punctuation = word[-1] if word[-1] in CLOSING_MARKS else ""
        letters = word.removesuffix(punctuation)
        if self._ignores_spacing and self._is_plain(letters):
            return letters.translate(self._spelling), *self._closings[punctuation]
        return tuple(self._cut_text(word))

    def split_plain(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Split each plain word into its first piece and a remainder.

        A plain word is letters plus an optional trailing punctuation mark. Any other word is
        returned whole as the remainder. Non-empty remainders can be passed to :meth:`pieces`.
        """
        if not self._ignores_spacing:
            return pa.repeat("", len(words)), words
        alphabet = "".join(map(chr, self._spelling))
        is_plain = pc.match_substring_regex(words, f"^[{alphabet}]+[{CLOSING_MARKS}]?$")
        letters = pc.if_else(is_plain, pc.ascii_rtrim(words, CLOSING_MARKS), "")
        code_points, offsets = arrays.code_points(letters)
        normalized = pa.array(
            map(self._spelling.get, LATIN_CODE_POINTS), pa.string()
        ).take(code_points)
        first_pieces = pc.binary_join(
            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), normalized), ""
        )
        return first_pieces, pc.if_else(is_plain, pc.utf8_ltrim(words, alphabet), words)

    def _cut_text(self, text: str) -> list[str | int]:
        pieces: list[str | int] = []
        for part in self._special.split(text):
            if part in self.special_ids:
                pieces.append(self.special_ids[part])
            elif part:
                pieces += [piece for piece, _ in self._cut(self._normalize(part))]
        return pieces

    def symbols(self, piece: str) -> tuple[str, ...]:
        """Split a piece into its initial BPE symbols, dropping out-of-vocabulary characters."""
        chars = *piece[:-1], piece[-1] + self.word_end
        return (
            chars
            if self._known.issuperset(chars)
            else tuple(s for s in chars if s in self.ids)
        )

    def symbol_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and offsets of the :meth:`symbols` for a batch of pieces."""
        code_points, offsets = arrays.code_points(pieces)
        inner_ids, final_ids = self._ids_by_code_point
        ids = inner_ids.take(code_points, mode="clip")
        last_positions = offsets[1:][np.diff(offsets) > 0] - 1
        ids[last_positions] = final_ids.take(code_points[last_positions], mode="clip")
        in_vocab = ids >= 0
        return (
            (ids, offsets)
            if in_vocab.all()
            else (ids[in_vocab], arrays.lengths_to_offsets(in_vocab)[offsets])
        )

    @cached_property
    def _ids_by_code_point(self) -> list[np.ndarray]:
        """Lookup tables from code point to id for a piece's non-final and final symbols.

        Unknown symbols map to -1. The last entry covers all higher code points.
        """
        tables = []
        for suffix in ("", self.word_end):
            ids = {
                ord(s[0]): id_ for s, id_ in self.ids.items() if s and s[1:] == suffix
            }
            tables.append(table := np.full(max(ids, default=0) + 2, -1))
            table[list(ids)] = list(ids.values())
        return tables


class BoundedCache:
    """Memoizes a batch function per input string, clearing the cache when it exceeds its limit."""

    def __init__(self, compute: Callable[[list[str]], Iterable]) -> None:
        self._compute = compute
        self._known: dict[str, object] = {}
        self._characters = 0

    def __call__(self, unique_keys: list[str]) -> list:
        if self._characters > REMEMBERED_CHARACTERS:
            self._known, self._characters = {}, 0
        cache = self._known
        misses = [key for key in unique_keys if key not in cache]
        cache.update(zip(misses, self._compute(misses)))
        self._characters += sum(map(len, misses))
        return [cache[key] for key in unique_keys]
