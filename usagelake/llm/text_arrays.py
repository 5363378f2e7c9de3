"""Utilities for representing blocks of texts as flat NumPy arrays.

Ragged data is stored as a flat array with either ``offsets`` (row i is ``offsets[i]:offsets[i + 1]``) or parent indices
(``owners``: the row index of each element, in ascending order).
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# An odd multiplier for rolling hashes: 2**64 divided by the golden ratio.
ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums(owners: np.ndarray, values: np.ndarray | None, n_rows: int) -> np.ndarray:
    """Sum the integer ``values`` of each row, or count its elements if ``values`` is ``None``."""
    return np.bincount(owners, values, n_rows).astype(np.int64)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which all key arrays are constant."""
    if not len(keys[0]):
        return np.zeros(1, np.int64)
    is_boundary = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (as a zero-copy view) and offsets of a string or binary array without nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def append_newlines(texts: pa.StringArray) -> pa.StringArray:
    """Append a newline to each text to separate adjacent texts in a flat array."""
    return pc.binary_join_element_wise(texts, "\n", "")


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts and the offsets of each text."""
    concatenated = str(flatten_bytes(texts)[0], "utf-8")
    return np.frombuffer(concatenated.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@cache
def character_class(pattern: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for a character class such as ``[\\p{L}_]``."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        table[match.start() : match.end()] = True
    return table


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with their parent indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        word_lists.value_parent_indices().to_numpy()[is_non_empty],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to well-distributed 64-bit hashes using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + ROLLING_HASH_MULTIPLIER
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
