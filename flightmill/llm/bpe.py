"""Byte-pair encoding by a walk over a trie of the distinct words, and decoding.

A sequence of tokens is a byte-pair encoding exactly if every two neighbours, encoded together, stay
as they are. So the encoding of a prefix is its last token after the encoding of a shorter prefix,
and a trie node need only hold that last token. Words share the work on the prefixes they share.
The trie is walked a level at a time, on arrays; only its few deepest branches go node by node.

Ids are stored as little-endian unsigned 32-bit integers, the form that training jobs map to memory.
"""

import math
import struct
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from flightmill.llm import arrays
from flightmill.llm.texts import empty_if_null, with_computed_columns
from flightmill.llm.trie_levels import LevelEncoder, choose_vectorized_depth
from flightmill.llm.vocabulary import BoundedCache, Vocabulary, broadcast_tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODED_SCHEMA = pa.schema({"n_tokens": pa.int64(), "ids": pa.binary()})
DECODED_SCHEMA = pa.schema({"decoded": pa.string()})

# An encoder forgets which tokens may follow which once it has been asked about this many pairs.
MAX_CACHED_PAIRS = 500_000


def encode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and the packed ``ids`` of each row's ``text``, without a shuffle.

    No special token is added; one that a text spells out gets its id. A null or empty text has no
    ids, and no text is truncated. Every row is encoded alone, repeated or not. Other columns are
    passed on, unless they are named like a result, which replaces them.
    """
    return _apply_codec(
        docs, empty_if_null("text"), _Codec.encode, ENCODED_SCHEMA, tokenizer_file
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of each row's packed ``ids``, special tokens included.

    A file without a decoder has its tokens joined by spaces. Null ids give an empty text, and ids
    that the vocabulary lacks are skipped.
    """
    return _apply_codec(
        encoded,
        coalesce("ids", lit(b"")),
        _Codec.decode,
        DECODED_SCHEMA,
        tokenizer_file,
    )


def round_trip(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """:func:`decode` after :func:`encode`, in one visit to Python."""
    both = pa.unify_schemas([ENCODED_SCHEMA, DECODED_SCHEMA])
    return _apply_codec(
        docs, empty_if_null("text"), _Codec.round_trip, both, tokenizer_file
    )


def _apply_codec(
    frame: DataFrame,
    value: Column,
    step: Callable[["_Codec", pa.Array], Mapping],
    columns: pa.Schema,
    tokenizer_file: str | None,
) -> DataFrame:
    definition = broadcast_tokenizer(frame.sparkSession, tokenizer_file)
    return with_computed_columns(
        frame,
        value,
        lambda: partial(step, _Codec(Vocabulary(definition.value))),
        columns,
    )


class _LazyTable(dict):
    """A table whose entries are computed when they are first needed."""

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: str) -> object:
        return self.setdefault(key, self.compute(key))


class TrieEncoder:
    """Encodes many words at once. Each merge must make a new token from earlier ones."""

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        self.merges = merges
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.made_at = {left + right: rank for rank, (left, right) in enumerate(merges)}
        if len(self.made_at) < len(merges):
            raise ValueError("several merges make the same token")
        # The number of symbols in each merged token that is its own encoding; no other can occur.
        self.widths: dict[str, int] = {}
        for rank, pair in enumerate(merges):
            if any(self.made_at.get(part, -1) > rank for part in pair):
                raise ValueError(
                    f"the merge {pair} comes before one that makes its parts"
                )
            parts = [
                self.widths.get(part, 0) if part in self.made_at else 1 for part in pair
            ]
            if all(parts) and self.stay_apart(*pair, until=rank):
                self.widths["".join(pair)] = sum(parts)
        self.beginnings = {
            token[:end] for token in self.widths for end in range(len(token))
        }
        # Whatever the words, few different questions come up at the nodes.
        self._may_follow = _LazyTable(
            lambda token: _LazyTable(lambda left: self.stay_apart(left, token))
        )
        self._steps_after = _LazyTable(
            lambda tail: _LazyTable(partial(self._step, tail))
        )

    def stay_apart(self, left: str, right: str, until: float = math.inf) -> bool:
        """Whether no merge ranked below ``until`` crosses the border between two tokens.

        Goes back in time, undoing whichever of the two tokens at the border was made later.
        """
        made_at, ranks = self.made_at.get, self.ranks.get
        while ranks((left, right), math.inf) >= until:
            left_made = made_at(left, -1)
            right_made = made_at(right, -1)
            if left_made > right_made:
                left, until = self.merges[left_made][1], left_made
            elif right_made >= 0:
                # Of two merges with one rank, that across the border is further left and wins.
                right = self.merges[right_made][0]
                until = right_made + 1
            else:
                return True
        return False

    def encode(self, words: Sequence[Sequence[str]]) -> list[tuple[str, ...]]:
        """The tokens of each word, which is given as its symbols.

        Inserting sorted words into a trie visits its nodes depth first: each word keeps the part of
        the current path that it shares, and grows a new branch from there. A branch that has been
        left is not needed again, so it is dropped. Unsorted words merely share less.
        """
        encodings, previous = [], ()
        # The nodes of the current path from the root: the last token of each, and its next steps.
        last_tokens = [""]
        next_steps = [self._steps_after[""]]
        for word in words:
            depth = 1
            for symbol, on_path in zip(word, previous):
                if symbol != on_path:
                    break
                depth += 1
            del last_tokens[depth:], next_steps[depth:]
            steps = next_steps[-1]
            for symbol in word[depth - 1 :]:
                steps, endings = steps[symbol]
                # Exactly one ending may follow the encoding of what is before it.
                for token, width, may_follow in endings:
                    if may_follow[last_tokens[-width]]:
                        break
                else:
                    token = symbol
                last_tokens.append(token)
                next_steps.append(steps)
            encodings.append(self._read_back(last_tokens))
            previous = word
        if sum(map(len, self._may_follow.values())) > MAX_CACHED_PAIRS:
            for answers in self._may_follow.values():
                answers.clear()
        return encodings

    def _step(
        self, tail: str, symbol: str
    ) -> tuple[_LazyTable, list[tuple[str, int, _LazyTable]]]:
        """The steps after one more ``symbol``, and the merged tokens that it ends, widest first.

        A tail is the longest end of a prefix that could still grow into a token.
        """
        ends = [(tail[at:] + symbol, len(tail) - at + 1) for at in range(len(tail) + 1)]
        next_tail = next((end for end, _ in ends if end in self.beginnings), "")
        tokens = [
            (end, n, self._may_follow[end])
            for end, n in ends
            if self.widths.get(end) == n
        ]
        return self._steps_after[next_tail], tokens

    def _read_back(self, last_tokens: list[str]) -> tuple[str, ...]:
        tokens = []
        depth = len(last_tokens) - 1
        width_of = self.widths.get
        while depth:
            tokens.append(token := last_tokens[depth])
            depth -= width_of(token, 1)
        return tuple(reversed(tokens))


class _Codec:
    """Encodes and decodes within one task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.encoder = TrieEncoder(vocabulary.merges)
        self.levels = LevelEncoder(
            vocabulary.ids, vocabulary.merges, self.encoder.widths
        )
        self.word_ids = BoundedCache(self.encode_words)
        tokens = {
            id_: token
            for token, id_ in (vocabulary.ids | vocabulary.special_ids).items()
        }
        # Ends with a null, which stands for every id beyond the vocabulary.
        self.tokens = pa.array(
            [tokens.get(id_) for id_ in range(max(tokens) + 2)], pa.string()
        )

    def encode(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = self.vocabulary.words(texts)
        firsts, rests = self.vocabulary.split_plain(words.distinct)
        rests = rests.dictionary_encode()
        rest_ids = pa.array(self.word_ids(rests.dictionary.to_pylist()), pa.binary())
        parts = self.encode_pieces(firsts), rest_ids.take(rests.indices)
        by_word = (
            pc.binary_join_element_wise(*parts, b"")
            .cast(pa.large_binary())
            .take(words.codes)
        )
        ids, word_offsets = arrays.from_binary(by_word, TOKEN_ID_DTYPE)
        offsets = word_offsets[words.offsets]
        return {"n_tokens": np.diff(offsets), "ids": arrays.to_binary(ids, offsets)}

    def decode(self, packed: pa.Array) -> dict[str, pa.Array | list[str]]:
        ids, offsets = arrays.from_binary(packed, TOKEN_ID_DTYPE)
        tokens = self.tokens.take(np.minimum(ids, len(self.tokens) - 1))
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        if decoder := self.vocabulary.decoder:
            return {"decoded": [decoder.decode(text) for text in lists.to_pylist()]}
        return {"decoded": pc.binary_join(lists, " ")}

    def round_trip(self, texts: pa.Array) -> dict:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["ids"])

    def encode_words(self, words: list[str]) -> list[bytes]:
        cut = [self.vocabulary.pieces(word) if word else () for word in words]
        ordinary = list(
            {piece for pieces in cut for piece in pieces if isinstance(piece, str)}
        )
        ids = dict(
            zip(
                ordinary,
                self.encode_pieces(pa.array(ordinary, pa.string())).to_pylist(),
            )
        )
        ids.update(
            {
                id_: _pack_token_ids([id_])
                for id_ in self.vocabulary.special_ids.values()
            }
        )
        return [b"".join(map(ids.get, pieces)) for pieces in cut]

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        coded = pieces.dictionary_encode()
        order = pc.sort_indices(coded.dictionary).to_numpy()
        lengths = pc.utf8_length(coded.dictionary).to_numpy()[order]
        is_deep = lengths > choose_vectorized_depth(lengths)
        shallow, deep = order[~is_deep], order[is_deep]
        by_levels = self.walk_levels(coded.dictionary.take(shallow))
        by_nodes = self.walk_nodes(coded.dictionary.take(deep))
        places = np.argsort(np.concatenate([shallow, deep]))
        return pa.concat_arrays([by_levels, by_nodes]).take(
            places[coded.indices.to_numpy()]
        )

    def walk_levels(self, pieces: pa.Array) -> pa.Array:
        ids, offsets = self.levels.encode(*self.vocabulary.symbol_ids(pieces))
        return arrays.to_binary(ids.astype(TOKEN_ID_DTYPE), offsets)

    def walk_nodes(self, pieces: pa.Array) -> pa.Array:
        ids = self.vocabulary.ids
        encodings = self.encoder.encode(
            map(self.vocabulary.symbols, pieces.to_pylist())
        )
        packed = [
            _pack_token_ids([ids[token] for token in tokens]) for tokens in encodings
        ]
        return pa.array(packed, pa.binary())


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
