"""Near-duplicate detection with SimHash: documents are linked if their fingerprints are close in Hamming distance.

Fingerprints are deduplicated before the search, and edges are only ever stored as spanning forests, so the row count
stays linear in the size of a group.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, struct, xxhash64
from xxhash import xxh64_intdigest

from usagelake.llm import text_arrays as arrays
from usagelake.llm.gray_index import find_spanning_edges
from usagelake.llm.rows import ROW_KEY, select_keyed_texts, row_key, sanitize_text
from usagelake.llm.tasks import Columns, with_computed_columns
from usagelake.operators.components import find_connected_components
from usagelake.operators.joins import skew_join
from usagelake.storage import materialize_measured

_SEED = 42


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a long in which a bit is set if it is set in more than half of the text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words joined by spaces,
    or all words if there are fewer. Duplicate shingles are counted, and the hash is XXH64 with seed 42. A tie leaves
    the bit unset. Null texts and texts without words get a fingerprint of zero.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        "fingerprint long",
        partial(_compute_fingerprints, shingle_words),
        1 << 18,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row, dropping all other columns.

    ``component_id`` is the smallest id reachable over edges with a Hamming distance of at most ``max_distance``. Texts
    without words form a regular group. Rows are linked only by fingerprint, not by id; a group whose ids are all null
    has a null id. Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    fingerprinted = _materialize_fingerprints(docs, shingle_words, id_col, text_col)
    fingerprint_groups = _with_groups(
        fingerprinted.groupBy("fingerprint").agg(F.min("id").alias("least")),
        max_distance,
    )
    component_ids = fingerprint_groups.groupBy("group").agg(
        F.min("least").alias("component_id")
    )
    labels = skew_join(fingerprint_groups, component_ids, ["group"], "inner").select(
        "fingerprint", "component_id"
    )
    return skew_join(fingerprinted, labels, ["fingerprint"]).select(
        col("id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per group of ``near_duplicate_groups``: the one with the smallest id.

    Null ids sort last. Ties on id are broken by a hash of the row's values, and identical rows are deduplicated.
    """
    sort_key = struct(isnull("id"), struct(*ROW_KEY).alias("key"))
    fingerprinted = _materialize_fingerprints(docs, shingle_words, id_col, text_col)
    fingerprint_groups = _with_groups(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("least")),
        max_distance,
    )
    canonical_keys = materialize_measured(
        fingerprint_groups.groupBy("group")
        .agg(F.min("least").alias("least"))
        .select("least.key")
    )

    # The one-row-per-key limit also applies before the shuffle. The join reuses that shuffle if key types match exactly.
    key = struct(*row_key(id_col, text_col)).cast(canonical_keys.schema["key"].dataType)
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    window = Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    deduplicated = keyed_docs.withColumn("copy", row_number().over(window)).filter(
        "copy = 1"
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    return materialize_measured(
        with_fingerprints(
            select_keyed_texts(docs, id_col, text_col), shingle_words
        ).drop("text")
    )


def _with_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group``, the smallest fingerprint in the connected component. Expects one row per fingerprint."""
    fingerprints = materialize_measured(fingerprints)
    roots = find_connected_components(
        find_spanning_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "group", coalesce("root", "fingerprint")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.StringArray) -> Columns:
    words, parent_indices = arrays.split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(words, " ", "")
    )
    text_offsets = arrays.lengths_to_offsets(
        arrays.sums(parent_indices, None, len(texts))
    )
    word_indices = np.arange(len(words))
    text_ends = text_offsets[parent_indices + 1]
    shingle_starts = np.flatnonzero(
        (word_indices + shingle_words <= text_ends)
        | (word_indices == text_offsets[parent_indices])
    )
    byte_starts = word_offsets[shingle_starts]
    byte_ends = (
        word_offsets[
            np.minimum(shingle_starts + shingle_words, text_ends[shingle_starts])
        ]
        - 1
    )

    buffer = word_bytes.tobytes()
    shingles = (
        buffer[start:end] for start, end in zip(byte_starts.data, byte_ends.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingle_starts)
    )
    return {
        "fingerprint": _majority_bits(
            hashes, parent_indices[shingle_starts], len(texts)
        )
    }


def _majority_bits(
    hashes: np.ndarray, parent_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    offsets = arrays.run_offsets(parent_indices)
    fingerprints = np.zeros(n_texts, np.uint64)
    for bit in range(64):
        bit_counts = np.add.reduceat(hashes >> bit & 1, offsets[:-1])
        fingerprints[parent_indices[offsets[:-1]]] |= (
            2 * bit_counts > np.diff(offsets)
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)
