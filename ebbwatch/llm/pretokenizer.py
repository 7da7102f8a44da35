"""Pre-tokenization: split text into the words that a byte-level BPE encodes independently.

A word is a run of letters, of digits or of other visible characters, with an optional leading space;
an English contraction; or a run of whitespace, excluding its last character if a word follows.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a single word with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _DIGIT, _OTHER, _WHITE = range(5)
_CHARACTER_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}


class WordSplitter:
    """Finds word boundaries in a batch of texts, treating each special token as a separate word."""

    def __init__(self, special_tokens: Sequence[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._class_of = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries in UTF-8 ``data``, whose texts are delimited by ``offsets``."""
        raw_bytes = data.tobytes()
        code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        matches = [
            m.span()
            for bounds in pairwise(offsets.tolist())
            for m in self._special.finditer(raw_bytes, *bounds)
        ]
        special_spans = np.searchsorted(
            byte_offsets, np.array(matches, np.int64).reshape(-1, 2)
        )

        is_hard_boundary = np.zeros(len(byte_offsets), bool)
        is_hard_boundary[np.searchsorted(byte_offsets, offsets)] = is_hard_boundary[
            special_spans.ravel()
        ] = True
        is_word_start = self._run_starts(code_points, is_hard_boundary)
        _split_contractions(is_word_start, code_points, is_hard_boundary)
        for start, end in special_spans.tolist():
            is_word_start[start + 1 : end] = False
        return byte_offsets[is_word_start]

    def _run_starts(
        self, code_points: np.ndarray, is_hard_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._classify(code_points)
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]
        is_whitespace = classes == _WHITE
        precedes_word = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_word_start[:-2] |= precedes_word
        is_word_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))
        return is_word_start

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._class_of[code_points]
        cache_misses = np.flatnonzero(classes == _UNKNOWN)
        for code_point in np.flatnonzero(
            np.bincount(code_points[cache_misses])
        ).tolist():
            self._class_of[code_point] = _character_class(chr(code_point))
        classes[cache_misses] = self._class_of[code_points[cache_misses]]
        return classes


def _character_class(character: str) -> int:
    """Classify a character with the ``tokenizers`` library, since Unicode versions disagree on what is a letter."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            kind
            for kind, example in _CHARACTER_CLASS_EXAMPLES.items()
            if len(split(example + character)) == 1
        ),
        _WHITE,
    )


def _split_contractions(
    is_word_start: np.ndarray, code_points: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(contraction, 1):
            candidates = candidates[~is_hard_boundary[candidates + offset]]
            candidates = candidates[code_points[candidates + offset] == ord(letter)]
        (
            is_word_start[candidates + 1],
            is_word_start[candidates + 1 + len(contraction)],
        ) = (False, True)
