"""Load and version tokenizer vocabulary files, and count tokens with the matching library."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa

from troycast.llm.arrays import (
    counts_to_offsets,
    from_utf8_buffers,
    slice_text_batches,
    to_utf8_buffers,
)

TokenCountFn = Callable[[pa.StringArray], np.ndarray]

LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}

# Encodings use about 100x the memory of their text, so keep batches small.
_ENCODE_BYTES = 1 << 17
# UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary file contents, serialized with tasks so that executors don't need the file."""

    library: str
    content: bytes

    @classmethod
    def load(cls, filename: str, tokenizer_dir: str | None = None) -> Vocabulary:
        """Load a ``.json`` or ``.model`` file from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(tokenizer_dir or os.environ.get("TOKENIZER_DIR", ""), filename)
        if path.suffix not in LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"{filename} must end in one of {', '.join(LIBRARY_BY_SUFFIX)}"
            )
        return cls(LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the vocabulary contents and the tokenizer library's name and version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def counter(self) -> TokenCountFn:
        """Return a function that counts tokens per text, without truncating or adding special tokens."""
        if self.library == "sentencepiece":
            return _make_sentencepiece_counter(self.content)
        count_fn = _make_tokenizers_counter(self.content)
        word_start_mask = _get_word_start_bytes(json.loads(self.content))
        return (
            count_fn
            if word_start_mask is None
            else lambda texts: _count_by_word(texts, word_start_mask, count_fn)
        )


def _make_sentencepiece_counter(content: bytes) -> TokenCountFn:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    return _make_batched_counter(lambda texts: model.encode(texts, num_threads=1))


def _make_tokenizers_counter(content: bytes) -> TokenCountFn:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _make_batched_counter(
        lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    )


def _make_batched_counter(encode_fn: Callable[[list[str]], list]) -> TokenCountFn:
    def count_tokens(texts: pa.StringArray) -> np.ndarray:
        batches = slice_text_batches(
            [pa.record_batch({"text": texts})], max_bytes=_ENCODE_BYTES
        )
        encodings = (
            tokens
            for batch in batches
            for tokens in encode_fn(batch["text"].to_pylist())
        )
        return np.fromiter(map(len, encodings), np.int64, len(texts))

    return count_tokens


def _get_word_start_bytes(config: dict) -> np.ndarray | None:
    """Return a mask of bytes that always start a word after a space, or None if splitting is unsafe.

    Byte-level BPE splits text before each space that precedes a visible character and never merges
    across the split. An added token there would override the split, so its first byte is excluded.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    splits_at_spaces = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(" " in token["content"] for token in added_tokens)
    )
    if not splits_at_spaces:
        return None
    word_start_mask = np.ones(256, bool)
    word_start_mask[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return word_start_mask


def _count_by_word(
    texts: pa.StringArray, word_start_mask: np.ndarray, count_fn: TokenCountFn
) -> np.ndarray:
    """Count tokens by splitting at pre-tokenizer boundaries and encoding each distinct segment once."""
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(data[1:])] = (data[:-1] == ord(" ")) & word_start_mask[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = from_utf8_buffers(data, boundaries).dictionary_encode()
    token_offsets = counts_to_offsets(
        count_fn(segments.dictionary)[segments.indices.to_numpy()]
    )
    return np.diff(token_offsets[np.searchsorted(boundaries, offsets)])
