"""Count byte-pair encoding (BPE) tokens without materializing them."""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightmill.llm.texts import empty_if_null, with_computed_columns
from flightmill.llm.vocabulary import BoundedCache, Vocabulary, broadcast_tokenizer

TOKEN_COUNT_SCHEMA = pa.schema({"n_tokens": pa.int64()})


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of each row's ``text``, without a shuffle.

    No special tokens are added; each one already in the text counts as one token. Null or empty
    text has 0 tokens, and text is never truncated. Rows are counted independently, including
    duplicates. Other columns are preserved; an existing ``n_tokens`` is replaced.
    """
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    return with_computed_columns(
        docs,
        empty_if_null("text"),
        lambda: _TokenCounter(Vocabulary(tokenizer_json.value)).count,
        TOKEN_COUNT_SCHEMA,
    )


def count_merges(symbols: Sequence[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count the merges applied to ``symbols``, lowest rank first and leftmost first on ties.

    The symbols form a linked list, and a heap holds their adjacent pairs. A popped pair is skipped
    as stale if either of its symbols has since been merged.
    """
    heap = [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(symbols), 1)
        if pair in ranks
    ]
    heapify(heap)
    nodes = ["", *symbols, ""]
    prev_pos = list(range(-1, len(nodes) - 1))
    next_pos = list(range(1, len(nodes) + 1))
    n_merges = 0
    while heap:
        rank, pos = heappop(heap)
        right = next_pos[pos]
        if ranks.get((nodes[pos], nodes[right])) != rank:
            continue
        n_merges += 1
        nodes[pos], nodes[right] = nodes[pos] + nodes[right], ""
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if (rank := ranks.get((nodes[left], nodes[next_pos[left]]))) is not None:
                heappush(heap, (rank, left))
    return n_merges


class _TokenCounter:
    """Per-task token counter that caches the count for each distinct word and piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self.word_lengths = BoundedCache(self.count_words)
        self.piece_lengths = BoundedCache(self.count_pieces)

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = self.vocabulary.words(texts)
        counts = self.word_lengths(words.spellings())
        return {"n_tokens": words.totals(np.array(counts, np.int64))}

    def count_words(self, words: list[str]) -> list[int]:
        word_pieces = [self.vocabulary.pieces(word) for word in words]
        text_pieces = list(
            {
                piece
                for pieces in word_pieces
                for piece in pieces
                if isinstance(piece, str)
            }
        )
        counts = dict(zip(text_pieces, self.piece_lengths(text_pieces)))
        counts.update(dict.fromkeys(self.vocabulary.special_ids.values(), 1))
        return [sum(map(counts.get, pieces)) for pieces in word_pieces]

    def count_pieces(self, pieces: list[str]) -> list[int]:
        piece_symbols = map(self.vocabulary.symbols, pieces)
        return [
            len(symbols) - count_merges(symbols, self.ranks)
            for symbols in piece_symbols
        ]
