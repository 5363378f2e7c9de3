"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed is a hash of the tokens at the 1 positions of a fixed mask; tokens at the 0 positions may differ. Document
seeds are joined with benchmark seeds, and each hit is then verified by comparing its context token by token.
A bounded-size Bloom filter drops almost all corpus seeds before the join, so the search shuffles no text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_count,
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    least,
    lit,
    struct,
    zip_with,
)

from usagelake.llm import text_arrays as arrays
from usagelake.llm.rows import ROW_KEY, join_results, select_keyed_texts
from usagelake.llm.tasks import Columns, blocks, map_batches
from usagelake.operators.dedup import first_per_key
from usagelake.storage import materialize_measured

# Scripts written without spaces between words. Each character is treated as a token.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# The Bloom filter uses one 64-bit word per benchmark seed, up to 32 MB. More seeds only raise the false positive rate.
_MAX_BLOOM_WORDS = 1 << 22
_BLOOM_SHIFTS = (34, 40, 46, 52, 58)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens, with at most ``max_substitutions`` mismatched or out of bounds.

    The masks must be lossless: for any placement of substitutions, some mask selects only matching window tokens.
    """

    window: int = 13
    max_substitutions: int = 3
    masks: tuple[str, ...] = ("110111", "11010011", "101000001011")

    def __post_init__(self):
        if not 0 <= self.max_substitutions < self.window <= 32:
            raise ValueError(
                "The window must be at most 32 tokens, and longer than the number of substitutions."
            )
        if any(
            set(mask) - {"0", "1"} or mask.strip("0") != mask or not mask
            for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, with a one at each end."
            )
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substitutions in combinations(range(self.window), self.max_substitutions):
            if all(
                shifted_mask & sum(1 << position for position in substitutions)
                for shifted_mask in shifted_masks
            ):
                raise ValueError(
                    f"The masks miss some overlaps with {self.max_substitutions} substitutions."
                )

    @property
    def reach(self) -> int:
        """The maximum offset, in tokens, of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per overlapping combination of document, benchmark item and alignment.

    ``benchmark`` has the columns ``item_id`` and ``text``. Tokens are runs of letters and digits; case, punctuation
    and whitespace are ignored. An item shorter than the rule's required number of matching tokens must match in full,
    and one shorter than every mask is too short to indicate contamination. Null and empty texts never match.

    The output columns are the document's ``id`` and ``text_hash``, ``item_id``, ``start`` and ``end`` (document code
    point offsets from the first verified seed to the last, end exclusive), ``n_tokens`` in that span, and
    ``item_share`` (``n_tokens`` divided by the item length). Duplicate rows in either input add no output rows.
    """
    # Seeds with the same context verify identically. Deduplicate them to avoid join fan-out on repetitive items.
    item_seeds = _extract_seeds(select_keyed_texts(benchmark, "item_id", "text"), rule)
    unique_seeds = materialize_measured(
        first_per_key(item_seeds, [*ROW_KEY, "seed", "context"], ["first"])
    )
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(unique_seeds))
    hits = (
        _extract_seeds(select_keyed_texts(docs, id_col, text_col), rule, bitmap)
        .alias("doc")
        .join(unique_seeds.alias("item"), "seed")
    )
    min_matches = least(lit(rule.window - rule.max_substitutions), "item.length")
    alignments = hits.filter(_max_matching_tokens(rule) >= min_matches).groupBy(
        "doc.id",
        "doc.text_hash",
        col("item.id").alias("item_id"),
        col("item.length").alias("item_length"),
        col("doc.first") - col("item.first"),
    )
    spans = alignments.agg(
        F.min("doc.start").alias("start"),
        F.max("doc.end").alias("end"),
        (F.max("doc.last") - F.min("doc.first") + 1).alias("n_tokens"),
    )
    return spans.selectExpr(
        *ROW_KEY,
        "item_id",
        "start",
        "end",
        "n_tokens",
        "n_tokens / item_length AS item_share",
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (number of matched benchmark items) and ``overlap_tokens`` (longest span).

    Overlaps come from ``find_overlaps``. Each row is evaluated on its own text, even if its id is null or duplicated.
    Null or empty text is never flagged, and long text is searched in full. Duplicate rows are preserved, empty input
    returns an empty DataFrame, and existing columns with the output names are overwritten.
    """
    overlap_stats = (
        find_overlaps(docs, benchmark, rule, id_col, text_col)
        .groupBy(*ROW_KEY)
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            F.max("n_tokens").alias("overlap_tokens"),
        )
    )
    joined = join_results(docs, materialize_measured(overlap_stats), id_col, text_col)
    counts = {name: coalesce(name, lit(0)) for name in ("n_items", "overlap_tokens")}
    return joined.withColumns({"contaminated": isnotnull("n_items"), **counts})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` would not flag, unchanged. An empty benchmark drops no rows."""
    contaminated = (
        find_overlaps(docs, benchmark, rule, id_col, text_col)
        .select(*ROW_KEY)
        .distinct()
    )
    return join_results(
        docs, materialize_measured(contaminated), id_col, text_col, "left_anti"
    )


def _max_matching_tokens(rule: OverlapRule) -> Column:
    """Return the maximum number of matching tokens in any window around a hit. Token 0 is out-of-bounds padding."""
    matches = zip_with(
        "doc.context", "item.context", lambda left, right: (left == right) & (left != 0)
    )
    window_mask = (1 << rule.window) - 1

    def max_window_matches(bits: Column) -> Column:
        counts = (
            bit_count(bits.bitwiseAND(window_mask << shift))
            for shift in range(rule.reach + 1)
        )
        return array_max(array(*counts))

    return aggregate(
        matches,
        lit(0).cast("long"),
        lambda acc, x: 2 * acc + x.cast("long"),
        max_window_matches,
    )


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, bitmap: Broadcast | None = None
) -> DataFrame:
    """Return one row per seed with its token range, code point range, text length and context tokens."""
    schema = f"""{texts.select(*ROW_KEY).schema.toDDL()},
        seed long, first long, last long, start long, end long, length long, context array<int>"""
    return map_batches(texts, schema, partial(_extract_partition_seeds, rule, bitmap))


def _extract_partition_seeds(
    rule: OverlapRule, bitmap: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows in (
        batch[block] for batch in batches for block in blocks(batch["text"], 1 << 18)
    ):
        hashes, row_idx, starts, ends = _tokens(rows["text"])
        offsets = arrays.lengths_to_offsets(arrays.sums(row_idx, None, len(rows)))
        for mask in rule.masks:
            n = max(len(hashes) - len(mask) + 1, 0)
            seeds = np.full(n, int(mask, 2), np.uint64)
            for position in (
                position for position, bit in enumerate(mask) if bit == "1"
            ):
                seeds = (
                    seeds * arrays.ROLLING_HASH_MULTIPLIER
                    + hashes[position : position + n]
                )
            seed_idx = np.flatnonzero(row_idx[:n] == row_idx[len(mask) - 1 :])
            if bitmap is not None:
                seed_idx = seed_idx[_probe_bloom_filter(bitmap.value, seeds[seed_idx])]
            first = seed_idx - offsets[row_idx[seed_idx]]
            yield {
                **{name: rows[name].take(row_idx[seed_idx]) for name in ROW_KEY},
                "seed": seeds[seed_idx].view(np.int64),
                "first": first,
                "last": first + len(mask) - 1,
                "start": starts[seed_idx],
                "end": ends[seed_idx + len(mask) - 1],
                "length": np.diff(offsets)[row_idx[seed_idx]],
                "context": _context_windows(hashes, row_idx, seed_idx, rule),
            }


def _tokens(texts: pa.StringArray) -> tuple[np.ndarray, ...]:
    """Return each token's hash, row index, and start and end offsets within its text."""
    code_points, offsets = arrays.code_points(
        arrays.append_newlines(pc.utf8_lower(texts))
    )
    in_token = arrays.character_class(r"[\p{L}\p{M}\p{N}]")[code_points]
    joinable = in_token & ~arrays.character_class(_UNSPACED_SCRIPT_PATTERN)[code_points]
    continuation = joinable & np.roll(joinable, 1)
    starts = np.flatnonzero(in_token & ~continuation)
    ends = np.flatnonzero(in_token & ~np.roll(continuation, -1)) + 1
    positions = np.flatnonzero(in_token) - np.repeat(starts, ends - starts)
    hashes = np.add.reduceat(
        arrays.mix64(positions << 21 | code_points[in_token]),
        arrays.lengths_to_offsets(ends - starts)[:-1],
    )
    row_idx = arrays.offsets_to_parent_indices(np.searchsorted(starts, offsets))
    return (
        arrays.mix64(hashes),
        row_idx,
        starts - offsets[row_idx],
        ends - offsets[row_idx],
    )


def _context_windows(
    hashes: np.ndarray, row_idx: np.ndarray, seed_idx: np.ndarray, rule: OverlapRule
) -> pa.ListArray:
    indices = seed_idx[:, None] + np.arange(-rule.reach, rule.window)
    clipped = indices.clip(0, len(hashes) - 1)
    in_bounds = (clipped == indices) & (row_idx[clipped] == row_idx[seed_idx, None])
    tokens = np.where(in_bounds, hashes[clipped].astype(np.int32) | 1, 0)
    return arrays.to_list_array(
        np.arange(len(seed_idx) + 1) * tokens.shape[1], tokens.ravel()
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's low bits select a word; groups of its high bits select the bits to set."""
    bitmap = np.zeros(min(1 << seeds.count().bit_length(), _MAX_BLOOM_WORDS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    words = (
        seeds.groupBy(expr(f"seed & {len(bitmap) - 1} AS word"))
        .agg(expr(f"bit_or({bits}) AS bits"))
        .toArrow()
    )
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _probe_bloom_filter(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds whose bits are all set in the Bloom filter."""
    words = bitmap[(seeds & (len(bitmap) - 1)).view(np.int64)]
    candidates = np.arange(len(seeds))
    for shift in _BLOOM_SHIFTS:
        candidates = candidates[
            words[candidates] >> (seeds[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
