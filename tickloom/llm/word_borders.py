"""Pre-tokenization for byte-level BPE: find the word boundaries that merges cannot cross.

A word is a run of letters, digits or other symbols, with an optional leading space; an English
contraction such as 's; a special token; or a run of whitespace, excluding its last character if a
word follows. The rules are vectorized over all bytes of a slice.
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_LETTER, _NUMBER, _SPACE, _OTHER, _NOT_MET = range(5)
# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(
            (token.encode() for token in special_tokens), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        # Unicode versions differ on new letters, so use the regex engine tokenizer files assume.
        self._classes = [
            Split(Regex(pattern), "removed") for pattern in (r"\p{L}", r"\p{N}", r"\s")
        ]
        self._kind_of = np.full(sys.maxunicode + 1, _NOT_MET, np.uint8)
        self._ascii_kinds = self._kinds_of_points(np.arange(256)).tobytes()

    def borders(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word boundary offsets in a buffer of concatenated, valid UTF-8 texts."""
        special_spans = self._special_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True

        char_classes = self._kinds(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        precedes_word = (
            (char_classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_hard_boundary[1:-1]
        )
        is_boundary[1:-1] &= ~(precedes_word & (data[:-1] == ord(" ")))
        last_spaces = np.flatnonzero(precedes_word)
        while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation_byte
        is_boundary[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, start=1):
                matches = matches[~is_hard_boundary[matches + i]]
                matches = matches[data[matches + i] == letter]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text_bounds = pairwise(offsets.tolist()) if self._special.search(data) else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in self._special.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = self._kinds_of_points(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_classes

    def _kinds_of_points(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kind_of[code_points] == _NOT_MET]
        ):
            class_matches = [
                not splitter.pre_tokenize_str(chr(code_point))
                for splitter in self._classes
            ]
            self._kind_of[code_point] = (
                class_matches.index(True) if any(class_matches) else _OTHER
            )
        return self._kind_of[code_points]
