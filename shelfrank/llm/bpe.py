"""Byte-pair encoding (BPE) using contiguous rank arrays, and the corresponding decoder.

Each word is an array of tokens, with a parallel array holding the merge rank of each adjacent pair.
Each step merges the lowest-ranked pair and recomputes the two neighbouring ranks. Words with the
same token count are stacked into a matrix, so each step is vectorized over thousands of words.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from shelfrank.llm.arrays import (
    list_column,
    lengths_to_offsets,
    python_values,
    concat_ranges,
)
from shelfrank.llm.frames import map_column, cache_per_worker, text_or_empty
from shelfrank.llm.tokenization import Encoded, TokenizerFile, shared_encoder

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap.
SHORT_WORD_BYTES = 48


def _require_byte_level_bpe(file: TokenizerFile) -> None:
    model = file.settings["model"]
    pre_tokenizers = file.steps("pre_tokenizer")
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and [step["type"] for step in pre_tokenizers[-1:]] == ["ByteLevel"]
        and all(
            char + suffix in model["vocab"]
            for char in ByteLevel.alphabet()
            for suffix in suffixes
        )
        and (file.settings["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel"
        and file.has_plain_added_tokens
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE tokenizers with all 256 bytes are supported"
        )


class Merges:
    """BPE merge table mapping token id pairs to ranks, and ranks to merged token ids."""

    def __init__(self, vocabulary: dict[str, int], rules: list) -> None:
        pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
        self._edge = max(vocabulary.values()) + 1
        self._never = len(pairs)
        self._made = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self._rank_by_key = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._keys = pd.Index(self._rank_by_key.keys(), np.int64)
        self._ranks = np.array([*self._rank_by_key.values(), self._never], np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> Encoded:
        """Apply the merges to the concatenated words in ``symbols``, which is modified in place."""
        starts = lengths_to_offsets(lengths)[:-1]
        token_counts = lengths.copy()
        for word_indices, tokens in self._merge_short(symbols, starts, lengths):
            token_counts[word_indices] = tokens.shape[1]
            symbols[starts[word_indices, None] + np.arange(tokens.shape[1])] = tokens
        for word_index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            tokens = self._merge_long(
                symbols[starts[word_index] :][: lengths[word_index]].tolist()
            )
            token_counts[word_index] = len(tokens)
            symbols[starts[word_index] :][: len(tokens)] = tokens
        return Encoded(
            symbols[concat_ranges(starts, token_counts)],
            lengths_to_offsets(token_counts),
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._keys.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Yield the indices and merged tokens of short words, grouped by final token count.

        Each step shrinks the matrix by one column and appends the words of that width. A trailing
        column holds a sentinel id that never merges, so word boundaries need no special case.
        """
        max_width = min(int(lengths.max(initial=0)), SHORT_WORD_BYTES)
        word_indices = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_tokens = np.full((len(new_indices), width + 1), self._edge, np.int32)
            new_tokens[:, :width] = symbols[
                starts[new_indices, None] + np.arange(width)
            ]
            word_indices = np.concatenate([word_indices, new_indices])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._rank(new_tokens, np.roll(new_tokens, -1, axis=1))]
            )

            pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(pos)), pos] != self._never
            yield word_indices[~can_merge], tokens[~can_merge, :width]
            word_indices = word_indices[can_merge]
            tokens = tokens[can_merge]
            ranks = ranks[can_merge]
            pos = pos[can_merge]

            rows = np.arange(len(pos))
            tokens[rows, pos] = self._made[ranks[rows, pos]]
            keep_mask = np.arange(width + 1) != pos[:, None] + 1
            tokens = tokens[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            for pair_pos in (pos - 1, pos):
                ranks[rows, pair_pos] = self._rank(
                    tokens[rows, pair_pos], tokens[rows, pair_pos + 1]
                )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge one word in O(n log n) using a heap, in the same order as ``_merge_short``."""
        size = len(tokens)
        tokens.append(self._edge)
        next_pos = [*range(1, size + 1), size]
        prev_pos = [size, *range(size)]

        def rank_at(pos: int) -> int:
            return self._rank_by_key.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], self._never
            )

        heap = sorted((rank_at(pos), pos) for pos in range(size))
        while heap[0][0] != self._never:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = int(self._made[rank]), self._edge
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for pair_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(pair_pos), pair_pos))
        return [token for token in tokens if token != self._edge]


class RankArrayEncoder:
    """Encode text using the tokenizer's normalizer and pre-tokenizer, followed by ``Merges``."""

    def __init__(self, file: TokenizerFile) -> None:
        tokenizer = file.open()
        model = file.settings["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._merges = Merges(model["vocab"], model["merges"])

        # Words use one character per byte. Special tokens get code points after that alphabet.
        alphabet = ByteLevel.alphabet()
        added_tokens = file.settings["added_tokens"]
        special_start = ord(max(alphabet)) + 1
        self._inner_ids = np.array(
            [0] * special_start + [token["id"] for token in added_tokens], "<i4"
        )
        self._final_ids = self._inner_ids.copy()
        for char in alphabet:
            self._inner_ids[ord(char)] = model["vocab"][char]
            self._final_ids[ord(char)] = model["vocab"][
                char + (model["end_of_word_suffix"] or "")
            ]
        self._special_signs = {
            t["content"]: chr(n) for n, t in enumerate(added_tokens, special_start)
        }
        longest_first = sorted(self._special_signs, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _words(self, text: str) -> list[str]:
        words = []
        for segment in self._special.split(text):
            if segment in self._special_signs:
                words.append(self._special_signs[segment])
            elif segment:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def __call__(self, texts: list[str]) -> Encoded:
        words, text_offsets = [], [0]
        for text in texts:
            words += self._words(text)
            text_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[code_points]
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self._final_ids[code_points[word_ends]]
        merged = self._merges.apply(symbols, lengths)
        return Encoded(merged.ids, merged.offsets[text_offsets])


class Decoder:
    """Decode lists of token ids to text, including special tokens.

    A byte-level decoder restores the original bytes. If the tokenizer defines no decoder, tokens
    are joined with spaces, matching the ``tokenizers`` library.
    """

    def __init__(self, definition: str) -> None:
        file = TokenizerFile(definition)
        self._restores_bytes = file.settings["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in file.open().get_vocab().items()
        }

        # Printable bytes map to themselves; the rest map to consecutive code points from 256.
        printable = {ord(char) for char in ByteLevel.alphabet() if ord(char) < 256}
        char_to_byte = {chr(byte): byte for byte in printable}
        char_to_byte |= {
            chr(n): b for n, b in enumerate(sorted(set(range(256)) - printable), 256)
        }

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = self._restores_bytes and char_to_byte.keys() >= set(token)
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )

        token_ids = range(max(id_to_token) + 2)
        self._spellings = pa.array(
            [
                token_to_bytes(id_to_token[n]) if n in id_to_token else None
                for n in token_ids
            ]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            list_column(tokens, offsets), b"" if self._restores_bytes else b" "
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in python_values(joined)]
            )


def encode(docs: DataFrame, file: TokenizerFile) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, exactly matching the ``tokenizers`` library.

    Special tokens are encoded if present in the text, but none are added. Null or empty text yields
    an empty list, and there is no limit on text or word length. Rows are encoded independently,
    with no shuffle or deduplication. Other columns pass through; an existing ``ids`` is replaced.
    """
    _require_byte_level_bpe(file)
    get_encoder = shared_encoder(docs.sparkSession, file, RankArrayEncoder)
    ids = map_column(
        lambda texts: list_column(*get_encoder().encode(texts)),
        text_or_empty(),
        "array<int>",
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, file: TokenizerFile) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any column of that name.

    A null list yields an empty string, null and unknown ids are skipped, and incomplete UTF-8
    sequences are replaced with U+FFFD.
    """
    _require_byte_level_bpe(file)
    get_decoder = cache_per_worker(df.sparkSession, Decoder, file.definition)
    return df.withColumn(
        "decoded", map_column(lambda ids: get_decoder()(ids), "ids", "string")
    )


def round_trip(docs: DataFrame, file: TokenizerFile) -> DataFrame:
    """Return ``doc_id`` with the ``encode`` and ``decode`` results, using one Python worker per task.

    Chaining the two functions gives the same result, but each needs its own worker and memory.
    """
    _require_byte_level_bpe(file)
    get_encoder = shared_encoder(docs.sparkSession, file, RankArrayEncoder)
    get_decoder = cache_per_worker(docs.sparkSession, Decoder, file.definition)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = list_column(*get_encoder().encode(texts))
        return pa.StructArray.from_arrays([ids, get_decoder()(ids)], ["ids", "decoded"])

    result = map_column(
        encode_and_decode, text_or_empty(), "ids array<int>, decoded string"
    )
    return docs.select("doc_id", result.alias("trip")).select("doc_id", "trip.*")
