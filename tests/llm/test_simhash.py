import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    lower_ascii,
    prose,
    split_words,
)
from tests.samples import executed_plan
from usagelake.llm.gray_index import find_spanning_edges
from usagelake.llm.queries import simhash_groups
from usagelake.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    with_fingerprints,
)


def plain_fingerprint(text) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_component_ids(adjacency: np.ndarray) -> list[int]:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while (
        (
            propagated := np.minimum(
                labels, np.where(adjacency, labels, len(labels)).min(axis=1)
            )
        )
        != labels
    ).any():
        labels = propagated[propagated]
    return labels.tolist()


def hamming_adjacency_matrix(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def test_edge_case_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b c d", "A b\tc d  e", "x " * 70_000]
    rows = collect_sorted(with_fingerprints(documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "max_distance, group_size", [(4, 4096), (4, 50), (1, 7), (7, 3)]
)
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, many_tasks, max_distance, group_size
):
    rng = random.Random(max_distance)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), max_distance + rng.randint(0, 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values += [
        values[5] ^ rng.getrandbits(64) & 0x1111_1111_1111_1111 for _ in range(200)
    ]
    fingerprints = np.unique(np.array(values, np.uint64))

    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": fingerprints.view(np.int64)})
    )
    edges = find_spanning_edges(fingerprints_df, max_distance, group_size).toArrow()
    src, dst = (
        np.searchsorted(fingerprints, edges[endpoint].to_numpy().view(np.uint64))
        for endpoint in "ab"
    )
    actual = np.zeros((len(fingerprints),) * 2, bool)
    expected = hamming_adjacency_matrix(fingerprints, max_distance)
    actual[src, dst] = actual[dst, src] = True
    assert reference_component_ids(actual) == reference_component_ids(expected)


def test_dense_cluster_yields_bounded_edge_count(spark):
    n_edges = find_spanning_edges(
        spark.range(1 << 14).toDF("fingerprint"), max_distance=4, group_size=512
    ).count()
    assert (1 << 14) - 1 <= n_edges < 6 << 14


def test_deduplication_shuffles_texts_only_once(spark, many_tasks):
    plan = executed_plan(
        drop_near_duplicates(documents(spark, [prose(n, 20) for n in range(9)]))
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_sample_corpus_groups_match_brute_force(spark, medium_inputs, sample_texts):
    ids = sorted(sample_texts)
    fingerprints = np.array(
        [plain_fingerprint(sample_texts[doc_id]) for doc_id in ids], np.uint64
    )
    roots = reference_component_ids(hamming_adjacency_matrix(fingerprints, 4))
    expected = [
        (doc_id, f"{value:016x}", ids[root])
        for doc_id, value, root in zip(ids, fingerprints, roots)
    ]
    assert (
        list(map(tuple, collect_sorted(simhash_groups(spark, medium_inputs))))
        == expected
    )
    assert len(set(roots)) < len(set(fingerprints)) < len(ids)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    long_text = prose(1, 3000)
    other_text = prose(2, 50)
    unique_text = prose(3, 50)
    near_duplicates = [
        (None, long_text),
        (4, f"{long_text} more"),
        (2, long_text.upper()),
        (2, long_text.upper()),
    ]
    ids, texts = zip(
        *near_duplicates, (2, other_text), (None, unique_text), (9, None), (8, " ")
    )
    docs_df = documents(spark, texts, ids)
    actual = list(map(tuple, drop_near_duplicates(docs_df).collect()))
    assert sorted(actual, key=str) == sorted(
        [(2, long_text.upper()), (2, other_text), (None, unique_text), (8, " ")],
        key=str,
    )
    component_ids = (
        row.component_id for row in near_duplicate_groups(docs_df).collect()
    )
    assert sorted(component_ids, key=str) == [2] * 5 + [8, 8, None]
