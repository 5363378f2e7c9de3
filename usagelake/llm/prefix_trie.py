"""Array-backed tries of byte strings, and segmentation lattices of vocabulary pieces over their prefixes.

These let a dynamic programming algorithm evaluate each distinct prefix once, vectorized across all words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from usagelake.llm import text_arrays as arrays

ROOT = 0
# Larger text blocks share more prefixes, but use about 30 bytes of memory per input byte.
TRIE_BLOCK_SIZE = 1 << 21

_NODE_BATCH_SIZE = 1 << 16


class PrefixTrie:
    """Trie with one node per distinct prefix, numbered in breadth-first order from the empty prefix, ``ROOT``.

    Each node has a ``parent``, an incoming ``byte`` and a ``depth``. ``terminals`` maps each string to its last node.
    """

    def __init__(self, strings: pa.Array):
        order = pc.sort_indices(strings).to_numpy()
        data, offsets = arrays.flatten_bytes(strings.take(order))
        lengths = np.diff(offsets)
        depths = np.arange(len(data), dtype=np.int32) - np.repeat(offsets[:-1], lengths)
        is_new_node = _unshared_suffix_mask(data, offsets, depths)

        # The strings are sorted, so a byte in a shared prefix maps to the most recently created node at its depth.
        depth_order = np.argsort(
            depths.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        node_after = np.zeros(len(data) + 1, np.int32)
        node_after[depth_order + 1] = np.cumsum(
            is_new_node[depth_order], dtype=np.int32
        )
        node_positions = depth_order[is_new_node[depth_order]]

        self.parent = np.append(
            ROOT, np.where(depths[node_positions] > 0, node_after[node_positions], ROOT)
        )
        self.byte = np.append(np.uint8(0), data[node_positions])
        self.depth = np.append(np.int32(0), depths[node_positions] + 1)
        self.terminals = np.empty(len(strings), np.int64)
        self.terminals[order] = np.where(lengths > 0, node_after[offsets[1:]], ROOT)

    def __len__(self) -> int:
        return len(self.parent)


def _unshared_suffix_mask(
    data: np.ndarray, offsets: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that follow each string's longest common prefix with the previous string."""
    lengths = np.diff(offsets)
    previous_lengths = np.repeat(np.append(np.int32(0), lengths)[:-1], lengths)
    previous_indices = np.arange(len(data), dtype=np.int32) - previous_lengths
    is_mismatch = (depths >= previous_lengths) | (data != data[previous_indices])
    cumulative_mismatches = np.append(
        np.int32(0), np.cumsum(is_mismatch, dtype=np.int32)
    )
    return cumulative_mismatches[1:] > np.repeat(
        cumulative_mismatches[offsets[:-1]], lengths
    )


class SplitBoundaries:
    """Lookup table of adjacent byte pairs that do not occur in any vocabulary piece.

    Every segmentation must split between these bytes, so the parts can be processed independently with the same
    result. Tries are processed level by level, and splitting keeps them shallow for encoded data and unspaced scripts.
    """

    def __init__(self, pieces: pa.BinaryArray):
        data, offsets = arrays.flatten_bytes(pieces)
        pair_starts = np.flatnonzero(
            np.diff(arrays.offsets_to_parent_indices(offsets)) == 0
        )
        self._is_seam = np.ones((256, 256), bool)
        self._is_seam[data[pair_starts], data[pair_starts + 1]] = False

    def cut(self, strings: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split strings at forced boundaries and return the flattened parts with per-string offsets."""
        data, offsets = arrays.flatten_bytes(strings)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_seam[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_binary_array(data, boundaries), np.searchsorted(
            boundaries, offsets
        )


class Edges(NamedTuple):
    """Incoming lattice edges for ``nodes`` at the same depth. Each ``piece`` connects node ``start`` to node ``end``.

    Edges are sorted by end node, then by length; ``first`` is the index of each node's first edge.
    """

    nodes: slice
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class SuffixAutomaton:
    """Automaton that scans a prefix in reverse and matches every vocabulary piece that is a suffix of it.

    Every input byte must also be a single-byte piece, so that every prefix has a valid segmentation.
    """

    def __init__(self, pieces: Mapping[bytes, int]):
        states = PrefixTrie(pa.array([piece[::-1] for piece in pieces], pa.binary()))
        self._accepted = np.full(len(states), -1, np.int32)
        self._accepted[states.terminals] = list(pieces.values())

        # Pack the transition table: trim rows to their used byte range and concatenate. Cells store their source state.
        sources = states.parent[1:]
        labels = states.byte[1:].astype(np.int64)
        row_offsets = arrays.run_offsets(sources)
        min_labels = labels[row_offsets[:-1]]
        max_labels = labels[row_offsets[1:] - 1]
        packed_offsets = 256 + arrays.lengths_to_offsets(max_labels - min_labels + 1)
        self._row = np.zeros(len(states), np.int32)
        self._row[sources[row_offsets[:-1]]] = packed_offsets[:-1] - min_labels
        self._source, self._target = np.full(
            (2, packed_offsets[-1] + 256), -1, np.int32
        )
        cells = self._row[sources] + labels
        self._source[cells], self._target[cells] = sources, np.arange(1, len(states))

    def lattice(self, trie: PrefixTrie, deepest_first: bool = False) -> Iterator[Edges]:
        """Yield the incoming edges of all non-root nodes, in batches whose edges all start at shallower nodes."""
        direction = -1 if deepest_first else 1
        for batch_start in range(1, len(trie), _NODE_BATCH_SIZE)[::direction]:
            nodes = np.arange(
                batch_start, min(batch_start + _NODE_BATCH_SIZE, len(trie))
            )
            start, end, piece = self._matches(trie, nodes)
            offsets = arrays.run_offsets(end)
            for left, right in list(
                pairwise(arrays.run_offsets(trie.depth[nodes]).tolist())
            )[::direction]:
                edge_slice = slice(offsets[left], offsets[right])
                node_slice = slice(batch_start + left, batch_start + right)
                yield Edges(
                    node_slice,
                    offsets[left:right] - edge_slice.start,
                    start[edge_slice],
                    end[edge_slice],
                    piece[edge_slice],
                )

    def _matches(self, trie: PrefixTrie, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        matches = []
        cursors = ends
        states = np.zeros(len(ends), np.int32)
        while len(ends):
            cells = self._row[states] + trie.byte[cursors]
            active = np.flatnonzero((self._source[cells] == states) & (cursors != ROOT))
            ends = ends[active]
            cursors = trie.parent[cursors[active]]
            states = self._target[cells[active]]
            pieces = self._accepted[states]
            accepted = np.flatnonzero(pieces >= 0)
            matches.append((cursors[accepted], ends[accepted], pieces[accepted]))
        start, end, piece = map(np.concatenate, zip(*matches))
        order = np.argsort(end, kind="stable")
        return start[order], end[order], piece[order]
