"""Tokenizer definitions and batch encoding of text columns, with a per-word token ID cache."""

from __future__ import annotations

import hashlib
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from shelfrank.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    python_values,
    raw_bytes,
)
from shelfrank.llm.frames import WHITE_SPACE, cache_per_worker

# Tokenizer pipeline steps that are known never to cross word boundaries.
_WORD_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDS_WITHOUT_SPACES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# A word of lowercase Latin letters, which the steps above leave unchanged.
_PLAIN_WORD = "^[a-zß-öø-ÿ]+$"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\xc2\x9a\x80\x81"

_CACHE_BYTES = 128 * 2**20
_CACHE_ENTRY_BYTES = 130
_CHUNKS_PER_CALL = 256


class Encoded(NamedTuple):
    """Flattened token IDs for a batch; text ``i`` has ``ids[offsets[i] : offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    def with_end(self, end_id: int) -> Encoded:
        """Append ``end_id`` to the token IDs of every text."""
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return Encoded(ids, self.offsets + np.arange(len(self.offsets)))


ChunkEncoder = Callable[[list[str]], Encoded]


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: whitespace after a visible character, or punctuation after a letter."""
    is_visible = _byte_mask(data, bytes(range(0x21, 0x7F))).copy()
    is_visible[1:] |= (data[1:] >= 0x80) & ~_byte_mask(data[:-1], _WIDE_SPACE_BYTES)
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = is_visible[:-1] & _byte_mask(data[1:], WHITE_SPACE.encode())
    ends[1:-1] |= _byte_mask(data[:-1], string.ascii_letters.encode()) & _byte_mask(
        data[1:], b".,;:!?"
    )
    return ends


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` JSON definition, serialized with the job so executors need no local file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | os.PathLike) -> TokenizerFile:
        """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR``."""
        return cls(Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text("utf-8"))

    @cached_property
    def settings(self) -> dict:
        return json.loads(self.definition)

    @property
    def version(self) -> str:
        """A hash of the definition and library version, which together determine the token IDs."""
        return hashlib.sha256(
            f"{tokenizers.__version__}\n{self.definition}".encode()
        ).hexdigest()

    def open(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def steps(self, stage: str) -> list[dict]:
        """Return the steps of the ``normalizer`` or ``pre_tokenizer`` stage."""
        step = self.settings.get(stage)
        return (
            step.get("normalizers", step.get("pretokenizers", [step])) if step else []
        )

    @property
    def has_plain_added_tokens(self) -> bool:
        """Whether added tokens match literally, regardless of the surrounding text."""
        options = ("single_word", "lstrip", "rstrip", "normalized")
        return not any(
            token[name] for token in self.settings["added_tokens"] for name in options
        )

    @property
    def is_word_local(self) -> bool:
        """Whether text can be split at word boundaries and each chunk encoded independently."""
        pre_tokenizers = self.steps("pre_tokenizer")
        byte_level = [step for step in pre_tokenizers if step["type"] == "ByteLevel"]
        added_tokens = [
            token["content"].encode() for token in self.settings["added_tokens"]
        ]
        return (
            all(step in _WORD_LOCAL_NORMALIZERS for step in self.steps("normalizer"))
            and len(byte_level) == 1
            and not byte_level[0]["add_prefix_space"]
            and pre_tokenizers[:-1]
            == [_WORDS_WITHOUT_SPACES] * (not byte_level[0].get("use_regex", 1))
            and self.has_plain_added_tokens
            and not any(
                _word_ends(np.frombuffer(token, np.uint8)).any()
                for token in added_tokens
            )
        )

    @property
    def drops_white_space(self) -> bool:
        """Whether token IDs are independent of the amount and type of whitespace between words."""
        return self.is_word_local and _WORDS_WITHOUT_SPACES in self.steps(
            "pre_tokenizer"
        )


def _encode_each(tokenizer: tokenizers.Tokenizer, chunks: list[str]) -> Encoded:
    ids = [np.empty(0, "<i4")]
    lengths = [np.empty(0, int)]
    for batch in batched(chunks, _CHUNKS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, "<i4"))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
        )
    return Encoded(np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths)))


def library_encoder(file: TokenizerFile) -> ChunkEncoder:
    """Return a chunk encoder that uses the ``tokenizers`` library and adds no special tokens.

    Normalization and pre-tokenization take half of a word tokenizer's runtime, so plain words
    skip both.
    """
    if not file.drops_white_space:
        return partial(_encode_each, file.open())
    full_tokenizer = file.open()
    plain_tokenizer = file.open()
    plain_tokenizer.normalizer, plain_tokenizer.pre_tokenizer = None, ByteLevel(
        add_prefix_space=False, use_regex=False
    )

    def encode(chunks: list[str]) -> Encoded:
        words = pc.ascii_ltrim_whitespace(pa.array(chunks, pa.large_string()))
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        grouped_ids = pa.concat_arrays(
            list_column(*_encode_each(tokenizer, python_values(words.filter(mask))))
            for tokenizer, mask in (
                (full_tokenizer, ~is_plain),
                (plain_tokenizer, is_plain),
            )
        )
        ordered_ids = grouped_ids.take(is_plain.argsort(kind="stable").argsort())
        return Encoded(
            ordered_ids.flatten().to_numpy(),
            ordered_ids.offsets.to_numpy().astype(np.int64),
        )

    return encode


class TextEncoder:
    """Encodes text columns, producing the same token IDs as encoding each text in full.

    If the tokenizer allows it, texts are split into roughly word-sized chunks. Results are kept
    in a size-bounded cache, and only cache misses are sent to the tokenizer.
    """

    def __init__(
        self,
        file: TokenizerFile,
        method: Callable[[TokenizerFile], ChunkEncoder] = library_encoder,
    ) -> None:
        self._cuts_words = file.is_word_local
        self._encode_chunks = method(file)
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the token IDs of each text. Null and empty texts produce no tokens."""
        data, offsets = raw_bytes(texts)
        is_boundary = (
            _word_ends(data) if self._cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_column(data, boundaries).dictionary_encode()
        packed = pa.array(
            self._packed_ids(python_values(chunks.dictionary)), pa.large_binary()
        )
        ids, id_offsets = raw_bytes(packed.take(chunks.indices))
        return Encoded(
            ids.view("<i4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4
        )

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        if self._memo_bytes > _CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        if uncached := [chunk for chunk in chunks if chunk not in self._memo]:
            encoded = self._encode_chunks(
                [chunk.decode(errors="replace") for chunk in uncached]
            )
            self._memo.update(
                zip(uncached, python_values(binary_column(*encoded)), strict=True)
            )
            self._memo_bytes += encoded.ids.nbytes + sum(map(len, uncached))
            self._memo_bytes += _CACHE_ENTRY_BYTES * len(uncached)
        return list(map(self._memo.__getitem__, chunks))


def shared_encoder(
    spark: SparkSession,
    file: TokenizerFile,
    method: Callable[[TokenizerFile], ChunkEncoder] = library_encoder,
) -> Callable[[], TextEncoder]:
    """Return a getter that shares one encoder and its cache across a Python worker's tasks."""
    return cache_per_worker(
        spark,
        lambda definition: TextEncoder(TokenizerFile(definition), method),
        file.definition,
    )
