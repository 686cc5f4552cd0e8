"""Tests for level-by-level trie encoding against the tokenizers library."""

import random
from itertools import chain, pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from flightmill.llm import arrays
from flightmill.llm.bpe import TrieEncoder
from flightmill.llm.trie_levels import LevelEncoder, choose_vectorized_depth


@pytest.mark.parametrize("n_merges", range(40))
def test_level_encoder_matches_reference_on_random_vocabularies(n_merges):
    rng = random.Random(n_merges)
    vocab = {"a": 0, "b": 1}
    merges = []
    while len(merges) < n_merges:
        left, right = rng.choices(list(vocab), k=2)
        if left + right not in vocab and len(left + right) < 7:
            merges.append((left, right))
            vocab[left + right] = len(vocab)
    words = sorted(
        "".join(word) for length in range(10) for word in product("ab", repeat=length)
    )
    words += rng.choices(words, k=200)
    symbols = np.array([vocab[symbol] for symbol in chain(*words)])
    encoder = LevelEncoder(vocab, merges, TrieEncoder(merges).widths)
    tokens, offsets = encoder.encode(
        symbols, arrays.lengths_to_offsets(list(map(len, words)))
    )
    tokenizer = Tokenizer(models.BPE(vocab, merges))
    expected = [tokenizer.encode(word).ids for word in words]
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_vectorized_depth_ignores_word_length_outliers():
    assert choose_vectorized_depth(np.array([8] * 5_000 + [300, 1_000_000])) == 8
    assert choose_vectorized_depth(np.array([8] * 5_000 + [300] * 5_000)) == 300
    assert choose_vectorized_depth(np.array([1_000_000])) == 0
    assert choose_vectorized_depth(np.array([], np.int32)) == 0
