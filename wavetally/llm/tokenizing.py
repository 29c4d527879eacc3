"""Text tokenization with pretrained Hugging Face or SentencePiece tokenizers."""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from tokenizers.pre_tokenizers import ByteLevel

from wavetally.llm.ragged import RaggedArray
from wavetally.llm.slicing import CACHE_SLICE_BYTES, iter_text_slices
from wavetally.llm.word_cache import WordCache
from wavetally.tasks import step_cache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Dtype of token ids in binary output columns: little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_PLAIN_WORD_PATTERN = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
_BYTE_LEVEL_CHARS = {
    code_point: ByteLevel(add_prefix_space=False).pre_tokenize_str(chr(code_point))[0][
        0
    ]
    for code_point in range(0xC0, 0x100)
}

# Tokenizer pipeline steps whose effects never cross the boundaries returned by ``_find_word_boundaries``.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_WORD_LOCAL_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": _WORD_PATTERN,
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL,
    ],
)


@dataclass(frozen=True)
class Tokenizer:
    """An in-memory tokenizer file. It is serialized with the job, so executors don't need access to the file."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a ``.json`` or ``.model`` file. Relative names resolve against ``folder`` (default ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"A tokenizer file must end in one of {sorted(_LIBRARY_BY_EXTENSION)}, got {name!r}"
            )
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def version_digest(self) -> str:
        """The SHA-256 digest of the library name, library version and tokenizer file content."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    @property
    def n_ids(self) -> int:
        """The largest token id plus one."""
        return _get_encoder(self).n_ids

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text to the library's token ids, without adding special tokens, truncating or padding."""
        encoder = _get_encoder(self)
        return RaggedArray.concat(
            [
                RaggedArray.of_lists([], ID_TYPE),
                *map(encoder.encode, iter_text_slices(texts, CACHE_SLICE_BYTES)),
            ]
        )


class _Encoder(Protocol):
    n_ids: int

    def encode(self, texts: pa.Array) -> RaggedArray: ...


@step_cache
def _get_encoder(tokenizer: Tokenizer) -> _Encoder:
    """Return an encoder, cached per process so that later tasks in the same step reuse its word cache."""
    if tokenizer.library == "sentencepiece":
        return _SentencePieceEncoder(tokenizer.content)
    use_word_cache = _supports_per_word_encoding(json.loads(tokenizer.content))
    return (_CachedWordEncoder if use_word_cache else _TextEncoder)(tokenizer.content)


class _SentencePieceEncoder:
    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.n_ids = self._model.vocab_size()

    def encode(self, texts: pa.Array) -> RaggedArray:
        return RaggedArray.of_lists(
            [self._model.encode(text) for text in texts.to_pylist()], ID_TYPE
        )


class _TextEncoder:
    def __init__(self, content: bytes) -> None:
        # Disable the library's own parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.n_ids = max(self._model.get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> RaggedArray:
        encodings = (
            self._model.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return RaggedArray.of_lists([encoding.ids for encoding in encodings], ID_TYPE)


class _CachedWordEncoder(_TextEncoder):
    """Encoder that concatenates cached per-word token ids and calls the library only on cache misses."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._cache = WordCache(ID_TYPE)
        self._merge = self._model.model.tokenize
        probe = (
            " A"
            if self._model.normalizer is None
            else self._model.normalizer.normalize_str(" A")
        )
        [(probe, _)] = self._model.pre_tokenizer.pre_tokenize_str(probe)
        self._space = probe[:-1]
        self._lowers = probe.endswith("a")
        reserved_chars = "".join(
            token.content for token in self._model.get_added_tokens_decoder().values()
        )
        self._marks = np.array(
            [
                chr(byte) in set(string.punctuation) - set(reserved_chars)
                for byte in range(256)
            ]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_binary(texts)
        word_starts = _find_word_boundaries(text_bytes, self._marks)
        ids = self._cache.look_up(
            RaggedArray(
                text_bytes.values, np.append(word_starts, len(text_bytes.values))
            ),
            self._encode_word,
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(word_starts, text_bytes.offsets)]
        )

    def _encode_word(self, word: str) -> list[int]:
        if not _PLAIN_WORD_PATTERN.fullmatch(word):
            return self._model.encode(word, add_special_tokens=False).ids
        # Fast path: the pre-tokenizer never splits a plain word, and applying the merges directly is about 3x faster.
        letters = word[1:].lower() if self._lowers else word[1:]
        byte_level_word = (
            letters if letters.isascii() else letters.translate(_BYTE_LEVEL_CHARS)
        )
        return [token.id for token in self._merge(self._space + byte_level_word)]


def _find_word_boundaries(
    texts: RaggedArray, punctuation_mask: np.ndarray
) -> np.ndarray:
    """Return byte offsets of word boundaries that no token can span.

    A boundary is the start of a text, a space or line feed after a visible character, or a byte in ``punctuation_mask``
    after an ASCII letter. Visible means printable ASCII or U+00C0 to U+07FF; a word ending in any other character
    stays joined to the next word.
    """
    data = texts.values
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercased = data[:-1] | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= after_letter & punctuation_mask.take(next_bytes)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary[:-1])


def _supports_per_word_encoding(config: dict[str, Any]) -> bool:
    """Return whether encoding word by word is guaranteed to produce the same ids as encoding the whole text."""
    normalizers = _get_stage_steps(config.get("normalizer"), "normalizers")
    pre_tokenizers = _get_stage_steps(config.get("pre_tokenizer"), "pretokenizers")
    return (
        not config["model"].get("dropout")
        and all(step in _WORD_LOCAL_NORMALIZERS for step in normalizers)
        and any(
            _steps_match_settings(pre_tokenizers, settings)
            for settings in _WORD_LOCAL_PRE_TOKENIZERS
        )
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", ())
        )
    )


def _get_stage_steps(
    stage: dict[str, Any] | None, steps_key: str
) -> list[dict[str, Any]]:
    return stage.get(steps_key, [stage]) if stage else []


def _steps_match_settings(
    steps: Sequence[dict[str, Any]], settings: Sequence[dict[str, Any]]
) -> bool:
    return len(steps) == len(settings) and all(
        step | expected == step for step, expected in zip(steps, settings, strict=True)
    )
