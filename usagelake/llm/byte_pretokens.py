r"""Vectorized pre-tokenization for byte-level BPE.

Pre-tokens match ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Whether a match starts
at a character depends only on the surrounding characters, so array comparisons can replace the regex search.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.normalizers import Replace

from usagelake.llm import text_arrays as arrays

# _WALL marks a hard boundary: a special token or the end of a text. Neither matches nor lookaheads cross it.
_OTHER, _LETTER, _NUMBER, _SPACE, _WALL = range(5)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


class PreTokenizer:
    """Splits texts into pre-tokens. Each occurrence of a special token becomes its own pre-token."""

    def __init__(self, special_tokens: Collection[str]):
        self._kinds = _character_categories()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile("|".join(map(re.escape, longest_first)).encode())
            if special_tokens
            else None
        )

    def split(self, texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offset into it."""
        terminated = arrays.append_newlines(texts)
        (code_points, offsets), (data, _) = arrays.code_points(
            terminated
        ), arrays.flatten_bytes(terminated)
        byte_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        matches = self._special.finditer(data) if self._special else ()
        special_spans = np.searchsorted(
            byte_offsets, [match.span() for match in matches]
        ).reshape(-1, 2)

        categories = self._kinds[code_points]
        categories[offsets[1:] - 1] = _WALL
        for start, end in special_spans:
            categories[start:end] = _WALL
        is_start = _find_pretoken_starts(code_points, categories)
        is_start[special_spans[:, 0]] = True
        is_start[offsets[1:] - 1] = False

        starts = np.flatnonzero(is_start)
        text_offsets = np.searchsorted(starts, offsets)
        raw, _ = arrays.flatten_bytes(texts)
        return (
            arrays.to_binary_array(
                raw,
                np.append(
                    byte_offsets[starts]
                    - arrays.offsets_to_parent_indices(text_offsets),
                    len(raw),
                ),
            ),
            text_offsets,
        )


def _find_pretoken_starts(
    code_points: np.ndarray, categories: np.ndarray
) -> np.ndarray:
    is_start = categories != np.roll(categories, 1)

    # The last character of a whitespace run is its own pre-token or, if it is a space, prefixes the next one.
    last_spaces = np.flatnonzero(
        (categories[:-1] == _SPACE) & (categories[1:] < _SPACE)
    )
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, char in enumerate(contraction):
            starts = starts[
                (code_points[starts + offset] == ord(char))
                & (categories[starts + offset] != _WALL)
            ]
        is_start[starts + 1] = False
        is_start[starts + len(contraction)] = True
    return is_start


@cache
def _character_categories() -> np.ndarray:
    """Return the category of every code point, using the same Unicode version as the ``tokenizers`` library."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    categories = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    candidate_chars = Replace(Regex(r"[^\p{L}\p{N}\s]+"), "").normalize_str(all_chars)
    for category, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        category_chars = Replace(Regex(exclude_pattern), "").normalize_str(
            candidate_chars
        )
        categories[np.frombuffer(category_chars.encode("utf-32-le"), "<u4")] = category
    return categories
