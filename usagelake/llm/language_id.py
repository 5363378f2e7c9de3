"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from usagelake.functions.quoting import column_named
from usagelake.llm import text_arrays as arrays
from usagelake.llm.rows import sanitize_text
from usagelake.llm.tasks import Columns, with_computed_columns, blocks, map_batches
from usagelake.storage import materialize_measured

UNDETERMINED = "und"

_BLOCK_SIZE = 1 << 18
_MAX_BUFFERED_LANGUAGES = 128


@dataclass(frozen=True)
class NGrams:
    """Character n-gram features of length 1 to ``longest``, hashed into ``2 ** hash_bits`` buckets.

    Texts are lowercased, and each run of separators between words is collapsed to a single space.
    """

    longest: int = 4
    hash_bits: int = 17

    @property
    def n_buckets(self) -> int:
        return 1 << self.hash_bits

    def counts(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse counts in COO format: row (ascending), bucket and count. Texts without letters are omitted."""
        code_points, offsets = arrays.code_points(
            arrays.append_newlines(pc.utf8_lower(texts))
        )
        has_letter = np.logical_or.reduceat(
            arrays.character_class(r"\p{L}")[code_points], offsets[:-1]
        )
        in_word = arrays.character_class(r"[\p{L}\p{M}]")[code_points] & np.repeat(
            has_letter, np.diff(offsets)
        )
        keep_mask = in_word | np.roll(in_word, 1)
        symbols = np.where(in_word, code_points, ord(" "))[keep_mask]
        row_indices = arrays.offsets_to_parent_indices(offsets)[keep_mask]

        index_dtype = np.min_scalar_type(len(texts) << self.hash_bits)
        row_starts = (row_indices << self.hash_bits).astype(index_dtype)
        hashes = np.zeros(len(symbols), np.uint64)
        flat_indices = []
        for end_offset in range(min(self.longest, len(symbols))):
            n = len(symbols) - end_offset
            hashes = (
                hashes[:n] + symbols[end_offset:]
            ) * arrays.ROLLING_HASH_MULTIPLIER
            buckets = (hashes >> (64 - self.hash_bits)).astype(index_dtype)
            flat_indices.append(
                (row_starts[:n] | buckets)[row_indices[:n] == row_indices[end_offset:]]
            )
        flat_indices, counts = np.unique(
            np.concatenate([row_starts[:0], *flat_indices]), return_counts=True
        )
        return *np.divmod(flat_indices.astype(np.int64), self.n_buckets), counts


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A naive Bayes classifier. ``log_probabilities`` has one row per language (sorted) and one column per bucket."""

    features: NGrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.StringArray) -> Columns:
        rows, buckets, counts = self.features.counts(texts)
        starts = arrays.run_offsets(rows)[:-1]
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages and len(starts):
            log_likelihoods = np.array(
                [
                    np.add.reduceat(log_probs[buckets] * counts, starts)
                    for log_probs in self.log_probabilities
                ]
            )
            log_joint = log_likelihoods + self.log_priors[:, None]
            # Apply temperature scaling: counting each character once per n-gram length makes the posterior overconfident.
            odds = np.exp((log_joint - log_joint.max(axis=0)) / self.features.longest)
            label_indices[rows[starts]], scores[rows[starts]] = log_joint.argmax(
                axis=0
            ), 1 / odds.sum(axis=0)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            "score": scores,
        }


def train_language_model(
    docs: DataFrame,
    features: NGrams = NGrams(),
    smoothing: float = 0.1,
    max_languages: int = 500,
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train on all labeled rows whose text contains a letter. If there are none, the model has no languages.

    Counts are pre-aggregated per task before the shuffle. The model uses 4 bytes per language and bucket regardless of
    corpus size. More than ``max_languages`` labels raises ``ValueError`` before the counts are collected to the driver.
    """
    texts = docs.select(
        column_named(label_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    labeled_texts = texts.filter("lang IS NOT NULL")
    partial_counts = map_batches(
        labeled_texts,
        "lang string, bucket long, n long",
        partial(_count_by_language, features),
    )
    counts = materialize_measured(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    labels = counts.filter(col("bucket") == features.n_buckets).take(max_languages + 1)
    if len(labels) > max_languages:
        raise ValueError(
            f"{label_col} has more than {max_languages} values. Raise max_languages if that is meant."
        )

    languages = sorted(label.lang for label in labels)
    counts_table = counts.toArrow()
    matrix = np.zeros((len(languages), features.n_buckets + 1))
    rows = pc.index_in(
        counts_table["lang"], pa.array(languages, counts_table["lang"].type)
    )
    matrix[rows.to_numpy(), counts_table["bucket"].to_numpy()] = counts_table[
        "n"
    ].to_numpy()
    n_texts = matrix[:, -1]
    smoothed = matrix[:, :-1] + smoothing
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    # Ignore n-grams unseen in training, which would otherwise favor the language with the least training text.
    log_probabilities[:, ~matrix[:, :-1].any(axis=0)] = 0
    return LanguageModel(
        features, tuple(languages), np.log(n_texts / n_texts.sum()), log_probabilities
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior from 0 to 1.

    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` and 0, as do all texts
    if the model has no languages. Duplicate rows get identical results, empty input produces empty output, and
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        schema,
        lambda texts: broadcast_model.value.predict(texts),
        _BLOCK_SIZE,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any known language) with a score of at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot classify, so only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    predictions = identify_languages(
        docs.select(struct("*").alias("row"), column_named(text_col).alias("text")),
        model,
    )
    return predictions.filter(
        col("lang_pred").isin(sorted(allowed_languages)) & (col("score") >= min_score)
    ).select("row.*")


def _count_by_language(
    features: NGrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one task's partial n-gram counts per language. An extra trailing bucket holds the number of texts."""
    totals = defaultdict(lambda: np.zeros(features.n_buckets + 1, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in blocks(texts, _BLOCK_SIZE):
                rows, buckets, counts = features.counts(texts[block])
                np.add.at(totals[language], buckets, counts)
                totals[language][-1] += len(arrays.run_offsets(rows)) - 1
            if len(totals) > _MAX_BUFFERED_LANGUAGES:
                yield from _flush_counts(totals)
    yield from _flush_counts(totals)


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[Columns]:
    while totals:
        language, counts = totals.popitem()
        buckets = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(language, len(buckets)),
            "bucket": buckets,
            "n": counts[buckets],
        }
