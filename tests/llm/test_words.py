"""Test the vectorised word splitter against its reference regex and the ``tokenizers`` library."""

from __future__ import annotations

import sys

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.pre_tokenizers import ByteLevel

from fraudsieve.llm.words import WORD_PATTERN, character_kinds, split_words

TEXT_FRAGMENTS = [*"''  stmdrevlS7²é🙂!\0\n\t\x1c\x85\xa0", "'re", "'ve", "'ll"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@settings(max_examples=3000, deadline=None, database=None)
@given(pieces=st.lists(st.tuples(TEXT_STRATEGY, st.booleans()), max_size=4))
def test_split_words_matches_regex_within_each_piece(pieces):
    expected = [
        word
        for piece, atomic in pieces
        for word in ([piece] if atomic else regex.findall(WORD_PATTERN, piece))
    ]
    actual = split_words(
        [piece for piece, _ in pieces],
        [atomic for _, atomic in pieces],
        character_kinds(),
    )
    assert actual.to_pylist() == [word.encode() for word in expected if word]


def test_character_classes_match_tokenizers_for_all_characters():
    text = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    expected = [
        text[start:end].encode()
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]
    assert split_words([text], [False], character_kinds()).to_pylist() == expected
