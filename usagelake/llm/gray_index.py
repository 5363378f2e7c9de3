"""A hierarchical Gray-order index for exact Hamming distance search over 64-bit fingerprints.

Adjacent fingerprints in Gray order share most of their bits. Each node stores the bits common to all of its
fingerprints as a masked pattern. Pattern differences accumulate while descending two trees, and once they exceed the
distance threshold, that pair of subtrees is pruned. Based on Tang et al., "Efficient Processing of
Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).

The upper index levels are DataFrames. *Roots* are bucket keys made of whole bit blocks, chosen so that any two matching
fingerprints share one. A root's members are range-partitioned by Gray rank, so a skewed root is spread over many tasks.
Each partition's *section* of a root is split into *groups* of bounded size. A group is searched as a binary *tree*:
first against itself, then against the groups not pruned by the section-level or group-level patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
)

from usagelake.llm import text_arrays as arrays
from usagelake.llm.tasks import Columns, blocks, map_batches
from usagelake.storage import materialize_measured

_MEMBER_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, group_size: int = 4096
) -> DataFrame:
    """Return a sparse edge list (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized, with distinct values in its ``fingerprint`` column. ``group_size`` limits
    the number of fingerprints per tree and does not affect the resulting components.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16 bits.")
    masks = _root_masks(fingerprints.count(), max_distance, group_size)
    schema = "table int, root long, head long, shared long, is_cut boolean, members array<long>, leaders array<long>"
    groups = map_batches(
        _sort_by_gray_rank(fingerprints, masks),
        schema,
        partial(_build_groups, group_size, max_distance),
    )
    groups = materialize_measured(groups.withColumn("section", spark_partition_id()))

    local_edges = groups.selectExpr(
        "inline(zip_with(members, leaders, (a, at) -> struct(a, members[at]))) AS (a, b)"
    )
    pairs = _find_candidate_group_pairs(groups.filter("is_cut"), max_distance)
    return local_edges.filter("a != b").union(
        map_batches(
            pairs, "a long, b long", partial(_find_cross_group_edges, max_distance)
        )
    )


def _root_masks(n_fingerprints: int, max_distance: int, group_size: int) -> list[int]:
    """Return a mask for each choice of k of ``max_distance + k`` bit blocks. Matching fingerprints share at least k.

    k is the smallest value, capped at 3, at which uniformly distributed fingerprints fit in one group per root.
    """
    k = next(
        (
            k
            for k in (1, 2)
            if n_fingerprints <= group_size << (64 * k // (max_distance + k))
        ),
        3,
    )
    boundaries = [
        64 * block // (max_distance + k) for block in range(max_distance + k + 1)
    ]
    masks = map(
        sum,
        combinations(
            [(1 << high) - (1 << low) for low, high in pairwise(boundaries)], k
        ),
    )
    return np.array(list(masks), np.uint64).view(np.int64).tolist()


def _sort_by_gray_rank(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    ranked = fingerprints.select("fingerprint", col("fingerprint").alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    patterns = array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )
    keyed = ranked.select("*", posexplode(patterns).alias("table", "root"))
    return (
        keyed.repartitionByRange("table", "root", "rank")
        .sortWithinPartitions("table", "root", "rank")
        .drop("rank")
    )


def _build_groups(
    group_size: int, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield groups keyed by their first member, ``head``. ``is_cut`` marks those whose root may span other groups.

    ``leaders`` holds each member's component label: the index in the group of the first member of its component.
    """
    for rows in (
        batch.slice(start, group_size)
        for batch in batches
        for start in range(0, len(batch), group_size)
    ):
        tables, roots, members = (
            rows[name].to_numpy() for name in ("table", "root", "fingerprint")
        )
        offsets = arrays.run_offsets(tables, roots)
        starts = offsets[:-1]
        forest = _Forest(members, offsets, (offsets[:-1] + offsets[1:]) // 2)
        labels = forest.connect(
            forest.inner_nodes, np.arange(len(members)), max_distance
        )
        yield {
            "table": tables[starts],
            "root": roots[starts],
            "head": members[starts],
            "shared": np.bitwise_and.reduceat(members, starts)
            | ~np.bitwise_or.reduceat(members, starts),
            "is_cut": (starts == 0) | (starts == starts[-1]),
            "members": arrays.to_list_array(offsets, members),
            "leaders": arrays.to_list_array(
                offsets, labels - np.repeat(starts, np.diff(offsets))
            ),
        }


def _find_candidate_group_pairs(groups: DataFrame, max_distance: int) -> DataFrame:
    """Return the members of same-root group pairs that may match. The root self-join uses one pattern per section."""
    root_key = ["table", "root"]
    may_match = f"bit_count((a.head ^ b.head) & a.shared & b.shared) <= {max_distance}"
    patterns = groups.select(*root_key, "section", "head", "shared")
    shared_mask = expr("bit_and(shared) & (bit_and(head) | ~bit_or(head))")
    sections = patterns.groupBy(*root_key, "section").agg(
        F.min("head").alias("head"), shared_mask.alias("shared")
    )

    section_pairs = (
        sections.alias("a").join(sections.alias("b"), root_key).filter(may_match)
    )
    section_pairs = section_pairs.select(
        *root_key, "a.section", col("b.section").alias("visited")
    )
    probes = patterns.join(section_pairs, [*root_key, "section"]).withColumn(
        "section", col("visited")
    )
    pairs = (
        probes.alias("a")
        .join(patterns.alias("b"), [*root_key, "section"])
        .filter(f"a.head < b.head AND {may_match}")
    )
    pairs = pairs.selectExpr("`table`", "a.head AS left_head", "b.head AS right_head")
    for side in ("left", "right"):
        side_cols = (
            col(name).alias(f"{side}_{name}") for name in ("head", "members", "leaders")
        )
        pairs = pairs.join(
            groups.select("table", *side_cols), ["table", f"{side}_head"]
        )
    return pairs.selectExpr(
        "concat(left_members, right_members) AS members",
        "concat(left_leaders, transform(right_leaders, at -> at + size(left_members))) AS leaders",
        "size(left_members) AS n_left",
    )


def _find_cross_group_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Search each group pair as sibling subtrees, and yield edges between the representatives of merged components."""
    for rows in (
        batch[block]
        for batch in batches
        for block in blocks(batch["members"], _MEMBER_BATCH_SIZE)
    ):
        members = rows["members"].flatten().to_numpy()
        offsets = arrays.lengths_to_offsets(rows["members"].value_lengths().to_numpy())
        old_labels = rows["leaders"].flatten().to_numpy() + np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        forest = _Forest(members, offsets, offsets[:-1] + rows["n_left"].to_numpy())
        new_labels = forest.connect(np.arange(len(rows)), old_labels, max_distance)
        is_merged = (old_labels == np.arange(len(members))) & (new_labels != old_labels)
        yield {"a": members[is_merged], "b": members[new_labels[is_merged]]}


class _Forest:
    """Binary trees over slices of ``members``, each split first at its index in ``splits`` and then in halves.

    Tree roots are stored first. Node i covers ``low[i]:high[i]`` and has children ``child[i]`` and ``child[i] + 1``.
    All of its members match ``pattern[i]`` on the bits set in ``shared[i]``.
    """

    def __init__(self, members: np.ndarray, offsets: np.ndarray, splits: np.ndarray):
        low, high, levels = offsets[:-1], offsets[1:], []
        while len(low):
            levels.append((low, high))
            is_inner = high - low > 1
            low = np.c_[low, splits][is_inner].ravel()
            high = np.c_[splits, high][is_inner].ravel()
            splits = (low + high) // 2
        self.low, self.high = map(np.concatenate, zip(*levels))
        is_inner = self.high - self.low > 1
        self.child = len(offsets) - 1 + 2 * (np.cumsum(is_inner) - is_inner)
        self.inner_nodes = np.flatnonzero(is_inner)

        self.pattern, self.shared = members.view(np.uint64)[self.low], ~np.zeros(
            len(self.low), np.uint64
        )
        for start, stop in list(
            pairwise(arrays.lengths_to_offsets([len(level) for level, _ in levels]))
        )[::-1]:
            nodes = start + np.flatnonzero(is_inner[start:stop])
            a, b = self.child[nodes], self.child[nodes] + 1
            self.shared[nodes] = (
                self.shared[a] & self.shared[b] & ~(self.pattern[a] ^ self.pattern[b])
            )

    def connect(
        self, parents: np.ndarray, labels: np.ndarray, max_distance: int
    ) -> np.ndarray:
        """Return the component ``labels`` after merging all matches between the two subtrees of each parent."""
        size = self.high - self.low
        run_ids = _run_ids(labels)
        pending = [np.stack([self.child[parents], self.child[parents] + 1])]
        while pending:
            pairs = pending.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                pending += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            min_distances = np.bitwise_count(
                (self.pattern[a] ^ self.pattern[b]) & self.shared[a] & self.shared[b]
            )
            pairs = pairs[:, min_distances <= max_distance]

            # Skip node pairs whose members are already in one component; their matches cannot change the labels.
            first = self.low[pairs]
            last = self.high[pairs] - 1
            a, b = pairs[
                :,
                (run_ids[first] != run_ids[last]).any(axis=0)
                | np.not_equal(*labels[first]),
            ]
            is_leaf_pair = size[a] + size[b] == 2
            if is_leaf_pair.any():
                labels = _union_components(
                    labels, self.low[a[is_leaf_pair]], self.low[b[is_leaf_pair]]
                )
                run_ids = _run_ids(labels)
            if not is_leaf_pair.all():
                larger, smaller = np.where(size[a] >= size[b], [a, b], [b, a])[
                    :, ~is_leaf_pair
                ]
                pending.append(
                    np.block(
                        [
                            [self.child[larger], self.child[larger] + 1],
                            [smaller, smaller],
                        ]
                    )
                )
        return labels


def _run_ids(labels: np.ndarray) -> np.ndarray:
    return np.cumsum(np.diff(labels, prepend=0) != 0)


def _union_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    labels = labels.copy()
    while (is_disjoint := labels[a] != labels[b]).any():
        a = labels[a[is_disjoint]]
        b = labels[b[is_disjoint]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
