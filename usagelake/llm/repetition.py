"""Quality filters based on the fraction of a document covered by duplicate lines and repeated word n-grams.

The metrics follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from usagelake.llm import text_arrays as arrays
from usagelake.llm.rows import sanitize_text
from usagelake.llm.tasks import Columns, with_computed_columns

_SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to be kept. A metric equal to its threshold passes.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in repeated
    n-grams of ``repeat_window`` words. The other thresholds are character fractions, except the symbol-to-word ratio.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.3
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.5, 3: 0.35, 5: 0.25, 10: 0.2}
    )
    max_symbols_per_word: float = 0.3


def measure_repetition(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and quality rule results. Words are split on ASCII whitespace and are case-sensitive.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any repeated n-gram of ``repeat_window`` words, including its first occurrence;
    - ``line_coverage``: the fraction of characters in non-blank lines that belong to duplicate lines;
    - ``ngram_coverage_<n>``: the fraction of ``word_chars`` in n-grams that occurred earlier in the text;
    - ``base_failed``, ``failed_rules`` (the names of all failed rules) and ``kept``.

    Null or empty text gets zero for every metric and fails the minimum word count. Long texts are not truncated.
    Duplicate rows get identical results, empty input gives empty output, and columns with these names are overwritten.
    """
    coverage_columns = [
        "line_coverage",
        *(f"ngram_coverage_{n}" for n in rules.max_ngram_coverage),
    ]
    schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in coverage_columns),
        ]
    )
    docs_with_metrics = with_computed_columns(
        docs,
        sanitize_text(text_col),
        schema,
        partial(_compute_metrics, rules),
        block_size=1 << 18,
    )

    thresholds = [rules.max_line_coverage, *rules.max_ngram_coverage.values()]
    violations: dict[str, Column] = {
        "few_words": col("n_words") < rules.min_words,
        "repeat_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * col("n_words"),
        **{
            name: col(name) > threshold
            for name, threshold in zip(coverage_columns, thresholds)
        },
        "symbols": col("n_symbols") > rules.max_symbols_per_word * col("n_words"),
    }
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    base_failed = violations["few_words"] | violations["repeat_words"]
    return docs_with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "failed_rules": failed_rules,
            "kept": size(failed_rules) == 0,
        }
    )


def _compute_metrics(rules: QualityRules, texts: pa.StringArray) -> Columns:
    words, row_indices = arrays.split_words(texts)
    sum_by_row = partial(arrays.sums, row_indices, n_rows=len(texts))
    lengths = pc.utf8_length(words).to_numpy()
    data, offsets = arrays.flatten_bytes(texts)
    metrics = {
        "n_words": sum_by_row(None),
        "word_chars": sum_by_row(lengths),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOL_MASK[data]), offsets)
        ),
        **_measure_duplicate_lines(texts),
    }
    for n, starts, is_first in _find_repeated_ngrams(
        words, row_indices, max([rules.repeat_window, *rules.max_ngram_coverage])
    ):
        if n == rules.repeat_window:
            metrics["n_repeat_words"] = sum_by_row(
                _coverage_mask(starts, n, len(words))
            )
        if n in rules.max_ngram_coverage:
            duplicate_chars = sum_by_row(
                lengths * _coverage_mask(starts[~is_first], n, len(words))
            )
            metrics[f"ngram_coverage_{n}"] = duplicate_chars / np.maximum(
                metrics["word_chars"], 1
            )
    return metrics


def _find_repeated_ngrams(
    words: pa.Array, row_indices: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n with the start indices of n-grams repeated within a document and a mask of first occurrences.

    The rolling hash is only extended where the (n-1)-gram was repeated, so the candidate set shrinks as n grows.
    """
    word_hashes = arrays.mix64(row_indices << 32 | arrays.distinct(words)[1])
    padded_row_indices = np.append(row_indices, -1)
    starts = np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    for offset in range(max_n):
        is_same_row = padded_row_indices[starts + offset] == row_indices[starts]
        starts = starts[is_same_row]
        hashes = (
            hashes[is_same_row] * arrays.ROLLING_HASH_MULTIPLIER
            + word_hashes[starts + offset]
        )
        ngram_ids = arrays.distinct(pa.array(hashes))[1]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield offset + 1, starts, _is_first_occurrence(ngram_ids)[is_repeated]


def _measure_duplicate_lines(texts: pa.StringArray) -> Columns:
    lines_by_row = pc.split_pattern(texts, "\n")
    lines = lines_by_row.flatten()
    row_indices = lines_by_row.value_parent_indices().to_numpy().astype(np.int64)
    lengths = pc.utf8_length(pc.ascii_trim_whitespace(lines)).to_numpy()
    line_ids = arrays.distinct(pa.array(row_indices << 32 | arrays.distinct(lines)[1]))[
        1
    ]
    is_duplicate = ~_is_first_occurrence(line_ids) & (lengths > 0)
    sum_by_row = partial(arrays.sums, row_indices, n_rows=len(texts))
    coverage = sum_by_row(lengths * is_duplicate) / np.maximum(sum_by_row(lengths), 1)
    return {"n_dup_lines": sum_by_row(is_duplicate), "line_coverage": coverage}


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each id. Assumes ids are assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _coverage_mask(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return is_covered
