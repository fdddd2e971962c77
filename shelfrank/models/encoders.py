"""Text encoders that produce L2-normalized embeddings."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.functions.matrices import positions_in_runs, normalize_rows
from shelfrank.models.batching import TextModel, open_onnx

MAX_TOKENS = 256


class Encoder(TextModel, Protocol):
    """A model that outputs embeddings of dimension ``size``."""

    size: int


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of lowercased words (Weinberger et al., 2009).

    Requires no model files. Matching is purely lexical, so synonyms are not captured. As with a
    neural encoder, input is truncated to ``max_tokens`` tokens; None disables truncation.
    """

    size: int = 64
    max_tokens: int | None = MAX_TOKENS
    batch_size: int = field(default=2048, repr=False)

    def load(self) -> Callable[[list[str]], np.ndarray]:
        token_pattern = re.compile(r"[^\W_]+")

        @lru_cache(maxsize=2**18)
        def hash_token(token: str) -> int:
            """Hash a token to a bucket. Buckets below ``size`` count as +1, the rest as -1."""
            digest = hashlib.md5(token.encode(), usedforsecurity=False).digest()
            return int.from_bytes(digest[:4], "big") % (2 * self.size)

        def hash_chunk(chunk: str) -> list[int]:
            return list(map(hash_token, token_pattern.findall(chunk.lower())))

        def encode(texts: list[str]) -> np.ndarray:
            """Encode texts, splitting on whitespace in Arrow and hashing each unique chunk once."""
            chunks = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
            dict_encoded = chunks.flatten().dictionary_encode()
            unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            chunk_buckets = pa.array(
                map(hash_chunk, unique_chunks), pa.list_(pa.int32())
            ).take(dict_encoded.indices)
            tokens_per_text = np.diff(chunk_buckets.offsets.take(chunks.offsets))
            text_indices = np.repeat(np.arange(len(texts)), tokens_per_text)
            buckets = chunk_buckets.flatten().to_numpy() + 2 * self.size * text_indices
            if self.max_tokens is not None:
                buckets = buckets[positions_in_runs(text_indices) < self.max_tokens]
            counts = np.bincount(buckets, minlength=2 * self.size * len(texts))
            counts = counts.reshape(len(texts), 2 * self.size)
            return normalize_rows(counts[:, : self.size] - counts[:, self.size :])

        return encode


@dataclass(frozen=True)
class OnnxEncoder:
    """A pretrained ONNX sentence encoder with mean pooling over non-padding tokens.

    ``folder`` contains ``model.onnx`` and ``tokenizer.json``; see ``ship_folder``. The model's
    first output must be a hidden state of dimension ``size`` for each token.
    """

    folder: str
    size: int
    max_tokens: int = MAX_TOKENS
    batch_size: int = field(default=64, repr=False)

    def load(self) -> Callable[[list[str]], np.ndarray]:
        session, tokenizer = open_onnx(self.folder)
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.enable_padding(pad_id=(tokenizer.padding or {}).get("pad_id", 0))
        input_names = [model_input.name for model_input in session.get_inputs()]

        def encode(texts: list[str]) -> np.ndarray:
            tokenized = tokenizer.encode_batch(texts)
            ids = np.array([tokens.ids for tokens in tokenized], np.int64)
            mask = np.array([tokens.attention_mask for tokens in tokenized], np.int64)
            if not ids.size:
                return np.zeros((len(texts), self.size))
            inputs = {
                "input_ids": ids,
                "attention_mask": mask,
                "token_type_ids": 0 * ids,
            }
            states = session.run(None, {name: inputs[name] for name in input_names})[0]
            if states.shape[-1] != self.size:
                raise ValueError(
                    f"The model gives {states.shape[-1]} elements, not {self.size}"
                )
            # Sum pooling is equivalent to mean pooling after L2 normalization.
            return normalize_rows(
                np.einsum("btd,bt->bd", states, mask.astype(np.float32))
            )

        return encode
