"""Vectorized pre-tokenization: split batches of texts into the words that byte-level BPE vocabularies expect.

The words are the matches of ``WORD_PATTERN``. A word boundary depends only on a few surrounding characters,
so all boundaries are found by comparing shifted arrays, without creating a Python object per word.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

# The byte-level BPE pre-tokenization pattern, and the contraction suffixes it keeps attached to their apostrophe.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_BETWEEN_PIECES, _WHITE, _SYMBOL, _LETTER, _NUMBER = range(5)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Classify every code point. To match ``tokenizers``, letters and digits too new for it count as symbols."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    kinds = np.full(sys.maxunicode + 1, _SYMBOL, np.uint8)
    for kind, pattern in ((_WHITE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        kinds[_code_points("".join(regex.findall(pattern, all_chars)))] = kind
    new_codes = (
        code
        for code in np.flatnonzero(kinds >= _LETTER).tolist()
        if unicodedata.category(chr(code)) == "Cn"
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    kinds[[code for code in new_codes if len(pre_tokenize(f"!{chr(code)}")) == 1]] = (
        _SYMBOL
    )
    return kinds


def _word_starts(codes: np.ndarray, char_kinds: np.ndarray) -> np.ndarray:
    is_start = np.append(False, char_kinds[1:] != char_kinds[:-1])
    # Split the last whitespace character before non-whitespace from its run. A plain space joins the next word.
    is_last_whitespace = (char_kinds[:-1] == _WHITE) & (char_kinds[1:] > _WHITE)
    is_start[:-1] |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (codes[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_start & (codes == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[codes[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + len(suffix) + 1] = False, True
    return is_start


def split_words(
    pieces: Sequence[str], keep_whole: Sequence[bool], kinds: np.ndarray
) -> pa.BinaryArray:
    """Split text pieces into UTF-8 encoded words, in order. A piece flagged in ``keep_whole`` stays one word."""
    masked_pieces = (
        "a" * len(piece) if is_whole else piece
        for piece, is_whole in zip(pieces, keep_whole)
    )
    codes = _code_points("\0".join(["", *masked_pieces, ""]))
    char_kinds = kinds[codes]
    char_kinds[np.cumsum([0, *(len(piece) + 1 for piece in pieces)])] = _BETWEEN_PIECES

    data = "".join(pieces).encode()
    is_boundary = np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80
    is_boundary[is_boundary.copy()] = np.append(
        _word_starts(codes, char_kinds)[char_kinds != _BETWEEN_PIECES], True
    )
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
