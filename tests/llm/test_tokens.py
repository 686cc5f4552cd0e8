"""Tests for token counting, encoding and decoding against the tokenizers library."""

import cProfile
import json
import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from flightmill.llm import bpe, vocabulary
from flightmill.llm.token_counts import count_merges, count_tokens
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_padded_df,
    generate_prose,
    read_documents,
    add_conflicting_columns,
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_edge_case_documents(small_dir: str) -> list[tuple]:
    rng = random.Random(1)
    code_points = [
        *range(0x3100),
        *range(0xAC00, 0xAC40),
        *range(0x1F300, 0x1F340),
        *[32] * 2_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
        "It's we'RE 'd ''s don't 1234 x²½ ...!?",
        "a" * 20_001,
        " ".join(
            f"{c} {c}. {c}{c}s Z{c}?" for c in map(chr, vocabulary.LATIN_CODE_POINTS)
        ),
        generate_prose(rng, 60_000),
        *("".join(map(chr, rng.choices(code_points, k=200))) for _ in range(100)),
    ]
    return [
        *read_documents(small_dir),
        *((None, text) for text in texts),
        (5, "x"),
        (5, "x"),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_counts_and_decoded_text_match_reference_tokenizer(spark, small_dir, name):
    tokenizer_path = get_tokenizer_path(name)
    docs = load_edge_case_documents(small_dir)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), decoded))
    docs_df = add_conflicting_columns(create_padded_df(spark, docs))
    encoded_df = bpe.round_trip(docs_df, tokenizer_path).select(
        "doc_id", "n_tokens", "ids", "decoded"
    )
    assert_same_rows(encoded_df, expected)
    counts_df = count_tokens(docs_df, tokenizer_path).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, [row[:2] for row in expected])


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    result = bpe.decode(
        bpe.encode(
            create_padded_df(spark, list(enumerate(EDGE_CASE_TEXTS))), tokenizer_path
        ),
        tokenizer_path,
    )
    assert all(row.decoded == (row.text or "") for row in result.collect())


def test_decode_skips_null_and_unknown_ids(spark):
    packed = struct.pack("<3I", 512, 2**32 - 1, 49_407)
    ids_df = spark.createDataFrame([(None,), (packed,)], "ids binary")
    assert collect_sorted_rows(bpe.decode(ids_df).select("decoded")) == [
        ("",),
        ("in <|endoftext|>",),
    ]


@pytest.mark.parametrize("seed", range(40))
def test_trie_encoder_and_merge_counts_match_reference_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            merges.append(pair)
            tokens.append("".join(pair))
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    words = sorted(
        word for length in range(10) for word in product("ab", repeat=length)
    )
    expected = [tuple(tokenizer.encode("".join(word)).tokens) for word in words]
    assert bpe.TrieEncoder(merges).encode(words) == expected
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    assert [len(word) - count_merges(word, ranks) for word in words] == list(
        map(len, expected)
    )


def build_codec(tokenizer: Tokenizer) -> bpe._Codec:
    return bpe._Codec(vocabulary.Vocabulary(tokenizer.to_str().encode()))


def encode_packed_ids(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in encodings]


def test_encodes_uncached_words_without_per_word_python_calls():
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    stems = [
        "".join(rng.choices("etaoinshrTAéÖß", k=rng.randint(5, 9)))
        for _ in range(200_000)
    ]
    words = [stem + rng.choice(["", *vocabulary.CLOSING_MARKS]) for stem in stems]
    texts = [
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    ]
    codec = build_codec(tokenizer)
    batch = pa.array(texts)
    with cProfile.Profile() as profile:
        encoded = codec.round_trip(batch)
    assert encoded["ids"].to_pylist() == encode_packed_ids(tokenizer, texts)
    n_calls = sum(entry.callcount for entry in profile.getstats())
    n_unique_words = len(set(words))
    assert n_calls < n_unique_words


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()], ids=str)
def test_unknown_characters_and_blank_batches_produce_no_ids(kind):
    merges = [("a", "a"), ("a", "b</w>"), ("c", "aa")]
    tokens = ["a", "b", "c", "a</w>", "b</w>", *map("".join, merges)]
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.BPE(vocab, merges, end_of_word_suffix="</w>"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    codec = build_codec(tokenizer)
    words = list(map("".join, product("abcA漢.", repeat=5)))
    for texts in (words, ["", " "], ["A"], ["漢"], ["ab"]):
        assert codec.encode(pa.array(texts, kind))[
            "ids"
        ].to_pylist() == encode_packed_ids(tokenizer, texts)


def test_bounded_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(vocabulary, "REMEMBERED_CHARACTERS", 4)
    cache_misses = []
    cache = vocabulary.BoundedCache(
        lambda words: cache_misses.extend(words) or map(len, words)
    )
    assert [cache(["ab"]), cache(["cde", "ab"]), cache(["ab"])] == [[2], [3, 2], [2]]
    assert cache_misses == ["ab", "cde", "ab"]


def test_unsupported_tokenizer_raises_value_error(spark, tmp_path):
    tokenizer_path = tmp_path / "tokenizer.json"
    tokenizer_path.write_text(
        json.dumps({"model": {"type": "BPE", "dropout": 0.1}, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(create_padded_df(spark, []), str(tokenizer_path))


@pytest.mark.parametrize("operator", [count_tokens, bpe.round_trip])
def test_handles_empty_input_and_avoids_shuffles(spark, small_dir, operator):
    assert operator(create_padded_df(spark, [])).collect() == []
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert "Exchange" not in get_physical_plan(operator(docs_df))
