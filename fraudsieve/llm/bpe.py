"""Byte-level BPE encoding and decoding, with the same ids as the ``tokenizers`` library.

Text is split on special tokens and then into words. Each word starts as single-byte tokens, and adjacent
tokens are merged in the order of the vocabulary's merge list. Documents are independent, so there is no shuffle.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.names import named
from fraudsieve.llm.batches import batch_by_size, use_small_batches, values
from fraudsieve.llm.expressions import valid_utf8_or_empty
from fraudsieve.llm.frames import with_struct_fields
from fraudsieve.llm.words import character_kinds, split_words

SHORT_WORD_BYTES = 128

# Sentinel id for byte positions that do not start a token.
_INSIDE_TOKEN = -1

_NO_MERGE = 2**31 - 1
_CHARS_PER_BATCH = 2**22


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes indexed by id, special token ids, and merges as (left, right, merged) id rows.

    A merge's row index is its rank. ``kinds`` classifies characters as letters, digits, whitespace or symbols.
    """

    tokens: Sequence[bytes]
    specials: Mapping[str, int]
    merges: np.ndarray
    kinds: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file on the driver. Raise ``ValueError`` unless it is plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += (
        token.get(option)
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

    # The file encodes visible Latin-1 bytes as themselves and remaps the rest to code points starting at 256.
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, start=256))
    ids = model["vocab"]
    specials = {token["content"]: token["id"] for token in added_tokens}
    tokens = [b""] * (max([*ids.values(), *specials.values()]) + 1)
    for token, token_id in (ids | specials).items():
        tokens[token_id] = (
            token.encode()
            if token in specials
            else token.translate(to_latin1).encode("latin-1")
        )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in pairs], np.int32
    ).reshape(-1, 3)
    return Vocabulary(tokens, specials, merges, character_kinds())


class BpeMerger:
    """Applies BPE merges in place. ``parts`` holds the id of the token starting at each byte offset."""

    def __init__(self, merges: np.ndarray):
        pairs = merges[:, 0].astype(np.int64) << 32 | merges[:, 1]
        self._rank_of_pair = dict(zip(pairs.tolist(), range(len(pairs))))
        # get_indexer returns -1 for an unknown pair, which selects the trailing _NO_MERGE rank.
        self._pairs = pd.Index(list(self._rank_of_pair), np.int64)
        self._ranks = np.array([*self._rank_of_pair.values(), _NO_MERGE], np.int32)
        self._new_ids = merges[:, 2]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)

    def merge_short_words(
        self, parts: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply vectorized merges to many words, each with a contiguous row of token boundaries and one of pair ranks.

        Each iteration finds the minimum rank per row, deletes that boundary and recomputes the ranks on either
        side. All rows therefore shrink by one, and a word is added once the row width equals its length.
        """
        max_length = lengths.max(initial=1)
        bounds = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length - 1), np.int32)
        for width in range(max_length, 1, -1):
            new_bounds = starts[lengths == width, None] + np.arange(
                width, dtype=np.int32
            )
            bounds = np.vstack([bounds, new_bounds])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks_of(parts[new_bounds[:, :-1]], parts[new_bounds[:, 1:]]),
                ]
            )
            best_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(best_pos)), best_pos] != _NO_MERGE
            rows = np.flatnonzero(can_merge)
            pos = best_pos[can_merge]
            parts[bounds[rows, pos]], parts[bounds[rows, pos + 1]] = (
                self._new_ids[ranks[rows, pos]],
                _INSIDE_TOKEN,
            )
            keep_mask = can_merge[:, None] & (
                np.arange(-1, width - 1) != best_pos[:, None]
            )
            bounds = bounds[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask[:, 1:]].reshape(len(rows), width - 2)
            for adjacent_pos in (pos - 1, pos):
                rows = np.flatnonzero((adjacent_pos >= 0) & (adjacent_pos < width - 2))
                left = adjacent_pos[rows]
                ranks[rows, left] = self._ranks_of(
                    parts[bounds[rows, left]], parts[bounds[rows, left + 1]]
                )

    def merge_long_word(self, parts: np.ndarray) -> None:
        """Apply merges to one long word using a min-heap, since repeated scans would take quadratic time."""
        ids, size = parts.tolist(), len(parts)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        candidates: list[tuple[int, int]] = []

        def get_rank(pos: int) -> int | None:
            return (
                self._rank_of_pair.get(ids[prev_pos[pos]] << 32 | ids[pos])
                if 0 < pos < size
                else None
            )

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(candidates, (rank, pos))

        for pos in range(size):
            push_candidate(pos)
        while candidates:
            rank, pos = heapq.heappop(candidates)
            if ids[pos] != _INSIDE_TOKEN and get_rank(pos) == rank:
                start, end = prev_pos[pos], next_pos[pos]
                ids[start], ids[pos] = int(self._new_ids[rank]), _INSIDE_TOKEN
                next_pos[start], prev_pos[end] = end, start
                push_candidate(start)
                push_candidate(end)
        parts[:] = ids


class _Encoder:
    """Per-task BPE encoder. Each distinct word in a batch of texts is encoded only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._merger = BpeMerger(vocabulary.merges)
        self._specials = vocabulary.specials
        self._byte_ids = np.array(
            [vocabulary.tokens.index(bytes([byte])) for byte in range(256)], np.int32
        )
        longest_first = sorted(vocabulary.specials, key=len, reverse=True)
        self._split_at_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self._kinds = vocabulary.kinds

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        pieces = [piece for text in texts for piece in self._split_at_specials(text)]
        words = split_words(
            pieces, [piece in self._specials for piece in pieces], self._kinds
        ).dictionary_encode()
        lengths = pc.binary_length(words.dictionary).to_numpy()
        offsets = _sizes_to_offsets(lengths)
        parts = self._byte_ids[
            np.frombuffer(words.dictionary.buffers()[2], np.uint8, offsets[-1])
        ]

        is_short = lengths <= SHORT_WORD_BYTES
        self._merger.merge_short_words(parts, offsets[:-1][is_short], lengths[is_short])
        for word_idx in np.flatnonzero(~is_short):
            self._merger.merge_long_word(
                parts[offsets[word_idx] : offsets[word_idx + 1]]
            )
        for token, token_id in self._specials.items():
            if (word_idx := words.dictionary.index(token.encode()).as_py()) >= 0:
                (
                    parts[offsets[word_idx]],
                    parts[offsets[word_idx] + 1 : offsets[word_idx + 1]],
                ) = (token_id, _INSIDE_TOKEN)

        is_token = parts != _INSIDE_TOKEN
        ids = pa.ListArray.from_arrays(
            _sizes_to_offsets(is_token)[offsets], parts[is_token]
        ).take(words.indices)
        word_offsets = _sizes_to_offsets(lengths[words.indices.to_numpy()])
        first_word_indices = word_offsets.searchsorted(
            _sizes_to_offsets([len(text.encode()) for text in texts])
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )


def _sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def _decode_token_ids(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    unk_id = len(vocabulary.tokens)
    ids = id_lists.values.fill_null(unk_id).to_numpy()
    tokens = pa.array([*vocabulary.tokens, b""], pa.binary()).take(
        np.where((ids < 0) | (ids > unk_id), unk_id, ids)
    )
    joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b"")
    return pa.array(
        [raw.decode(errors="replace") for raw in values(joined)], pa.string()
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and the token count ``n_tokens``.

    Special tokens are never inserted, but any that appear in the text map to their ids. Null or empty text has no ids.
    ``round_trip`` also adds ``decoded``, as :func:`decode` would, without a second pass through Python.
    """

    @F.arrow_udf(f"token_ids array<int>{', decoded string' if round_trip else ''}")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for batch in batches:
            for texts in batch_by_size(values(batch), _CHARS_PER_BATCH):
                ids = encoder.encode(texts)
                fields = (
                    {"token_ids": ids, "decoded": _decode_token_ids(ids, vocabulary)}
                    if round_trip
                    else {"token_ids": ids}
                )
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    use_small_batches(docs.sparkSession)
    encoded = with_struct_fields(docs, encode_texts(valid_utf8_or_empty(text_col)))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` text column, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8,
    such as a truncated multi-byte character, is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, vocabulary)

    use_small_batches(df.sparkSession)
    return df.withColumn(
        "decoded",
        decode_ids(F.coalesce(named(ids_col).cast("array<bigint>"), F.array())),
    )
