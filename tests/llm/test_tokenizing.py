"""Tests that per-word encoding produces the same token IDs as the reference libraries do on full texts."""

from __future__ import annotations

import json
import weakref

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import WORDS, encode_with_reference, make_edge_case_rows
from wavetally.llm import tokenizing
from wavetally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from wavetally.llm.ragged import RaggedArray
from wavetally.llm.tokenizing import Tokenizer
from wavetally.llm.word_cache import WordCache
from wavetally.tasks import map_batches

FRAGMENTS = [
    *" \n\t\r.,'!|<>_1aAsSéÉßÿ×Σİ漢🙂\x00\x1c\x85\xa0̸́  　",
    *(
        "  ",
        "'s",
        "'ll",
        " the",
        " Über",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "abcdefghijkl",
    ),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.string()))]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_library(name):
    tokenizer = Tokenizer.load(name)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXT_STRATEGY, max_size=8))
    def assert_matches_reference(texts):
        assert encode_texts(tokenizer, texts) == [
            encode_with_reference(name, text) for text in texts
        ]

    assert_matches_reference()
    texts = [text or "" for _, text in make_edge_case_rows()] + [
        f"a {chr(code_point)}b {chr(code_point)}" for code_point in range(0x800)
    ]
    assert encode_texts(tokenizer, texts) == [
        encode_with_reference(name, text) for text in texts
    ]


def test_falls_back_to_full_text_encoding_when_tokens_may_span_words():
    config = json.loads(Tokenizer.load(BYTE_TOKENIZER).content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    content = json.dumps(config).encode()
    text = "first line,\nsecond line."
    expected = tokenizers.Tokenizer.from_buffer(content).encode(text).ids
    assert encode_texts(Tokenizer("tokenizers", content), [text]) == [expected]


def test_sentencepiece_models():
    tokenizer = Tokenizer.load("piece_bpe_32k.model")
    texts = ["", "Two  spaces </s> 漢字"]
    reference = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
    assert encode_texts(tokenizer, texts) == reference.encode(texts)


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match="must end in"):
        Tokenizer.load("byte_bpe_50k.tiktoken")


def test_lookups_stay_correct_when_full_cache_resets():
    cache = WordCache(np.uint32, capacity=64)
    rng = np.random.default_rng(0)
    vocabulary = [*WORDS[:150], "y" * 24, "y" * 25, "y" * 24 + "z", "y\x00", "y"]
    for size in rng.integers(0, 100, 60):
        words = [
            vocabulary[index] for index in rng.integers(len(vocabulary), size=size)
        ]
        encoded = cache.look_up(
            RaggedArray.of_binary(pa.array(words, pa.string())),
            lambda word: list(word.encode()),
        )
        assert [bytes(ids.tolist()).decode() for ids in encoded] == words


def test_cached_word_is_not_reencoded():
    cache, cache_misses = WordCache(np.uint32), []
    for _ in range(2):
        cache.look_up(
            RaggedArray.of_binary(pa.array(["a", "b", "a"])),
            lambda word: cache_misses.append(word) or [1],
        )
    assert cache_misses == ["a", "b"]


def test_worker_caches_encoder_until_it_runs_another_step(spark, monkeypatch):
    def track_encoder(batches):
        encoder_refs.append(
            weakref.ref(tokenizing._get_encoder(Tokenizer.load(BYTE_TOKENIZER)))
        )
        yield from batches

    encoder_refs, df = [], spark.range(1)
    monkeypatch.setattr(
        type(df),
        "mapInArrow",
        lambda _, function, schema: lambda: list(function(iter([]))),
    )
    tokenizing_task = map_batches(df, track_encoder, "id long")
    other_task = map_batches(df, iter, "id long")
    tokenizing_task()
    tokenizing_task()
    assert encoder_refs[0]() is encoder_refs[1]() is not None
    other_task()
    assert encoder_refs[0]() is None
