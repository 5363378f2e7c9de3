"""Score documents with a subword unigram language model, marginalizing over all segmentations.

The pieces of a pretrained vocabulary form a segmentation lattice for each word, and the forward algorithm sums over
all paths in log space. Pieces never cross word boundaries, so a document's marginal probability is the product of its
word marginals. A word-level unigram model with additive smoothing is also scored as a baseline.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log10,
    log2,
    octet_length,
)

from usagelake.llm import text_arrays as arrays
from usagelake.llm.prefix_trie import TRIE_BLOCK_SIZE, PrefixTrie, SuffixAutomaton
from usagelake.llm.rows import ROW_KEY, select_keyed_texts, sanitize_text
from usagelake.llm.tasks import Columns, with_computed_columns, blocks, map_batches
from usagelake.llm.vocabularies import UnigramVocabulary
from usagelake.operators.joins import null_safe_join
from usagelake.storage import materialize_measured

# Sentinel for the end token in the word counts. It cannot collide with a real word, since words are never empty.
_END_TOKEN = ""
_PSEUDOCOUNT = 0.5
_MAX_COMMON_WORD_LENGTH = 32


@dataclass(frozen=True, eq=False)
class LatticeModel:
    """Trained model parameters. Only ``word_counts`` (word, n) grows with the corpus, so it remains a DataFrame.

    ``piece_scores`` and ``end_score`` are natural log probabilities. ``common_words`` is a bounded subset of
    ``word_counts`` that is broadcast to executors; ``n_tokens`` and ``n_distinct`` cover the full table.
    """

    vocabulary: UnigramVocabulary
    piece_scores: np.ndarray
    end_score: float
    word_counts: DataFrame
    common_words: pa.Table
    n_tokens: int
    n_distinct: int
    n_texts: int


def train_lattice_model(
    docs: DataFrame,
    vocabulary: UnigramVocabulary,
    corpus_weight: float = 0.5,
    max_common_words: int = 500_000,
    text_col: str = "text",
) -> LatticeModel:
    """Count words and interpolate the vocabulary's piece probabilities with the corpus piece frequencies.

    Frequencies are expected counts over all segmentations under the vocabulary's original scores. If ``corpus_weight``
    is 0 or the corpus has no words, the original scores are used. The set of pieces never changes.

    Up to ``max_common_words`` of the most frequent words (at most 32 bytes each) are broadcast for scoring. The rest
    are looked up with a join, so the limit affects performance but not results.
    """
    if not 0 <= corpus_weight < 1:
        raise ValueError("corpus_weight must be at least 0 and less than 1.")
    partial_counts = map_batches(
        docs.select(sanitize_text(text_col).alias("text")),
        "word string, n long",
        _count_words,
    )
    word_counts = materialize_measured(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )

    # Bucket counts on a log scale with four buckets per power of two, so at most 256 rows are collected.
    agg_exprs = (
        "min(n) AS least",
        "count(*) AS words",
        "sum(n) AS tokens",
        f"sum(if(word = '{_END_TOKEN}', n, 0)) AS ends",
    )
    buckets = (
        word_counts.groupBy(floor(4 * log2("n"))).agg(*map(expr, agg_exprs)).collect()
    )
    cutoffs = [
        bucket.least
        for bucket in buckets
        if _count_words_with_min_frequency(buckets, bucket.least) <= max_common_words
    ]
    is_common = (col("n") >= min(cutoffs, default=math.inf)) & (
        octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    n_texts = sum(bucket.ends for bucket in buckets)

    piece_counts = _expected_piece_counts(
        word_counts.filter(col("word") != _END_TOKEN), vocabulary
    )
    prior = np.exp(vocabulary.scores - np.logaddexp.reduce(vocabulary.scores))
    piece_probs = (
        prior + corpus_weight * (piece_counts / piece_counts.sum() - prior)
        if piece_counts.any()
        else prior
    )
    end_prob = (n_texts + 1) / (piece_counts.sum() + n_texts + 2)
    return LatticeModel(
        vocabulary,
        piece_scores=np.log(piece_probs * (1 - end_prob)),
        end_score=math.log(end_prob),
        word_counts=word_counts,
        common_words=word_counts.filter(is_common).toArrow(),
        n_tokens=sum(bucket.tokens for bucket in buckets),
        n_distinct=_count_words_with_min_frequency(buckets, 1),
        n_texts=n_texts,
    )


def score_documents(
    docs: DataFrame, model: LatticeModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id and scores of each input row, dropping all other columns. Scores are log10 probabilities.

    - ``score``: the model probability of the text and its end token, marginalized over all segmentations;
    - ``vocabulary_score``: the same marginal under the vocabulary's original scores, which exclude the end token;
    - ``base_score``: the sum over tokens of ``log10((c + 0.5) / (N + 0.5 * (V + 1)))``, using the training counts;
    - ``n_tokens`` and ``n_known``: the total number of tokens and the number seen in training.

    Null or empty text is scored as just the end token. Each row is scored on its own text, even if its id is null or
    duplicated. Long texts are not truncated, duplicate rows get identical scores, and empty input gives empty output.
    """
    weights = np.column_stack([model.piece_scores, model.vocabulary.scores])
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, weights, model.common_words)
    )
    schema = "n_words long, n_common long, common_gain double, learned double, given double, rare array<string>"
    texts = select_keyed_texts(docs, id_col, text_col)
    scored = with_computed_columns(
        texts,
        col("text"),
        schema,
        lambda block: _score(*broadcast_model.value, block),
        TRIE_BLOCK_SIZE,
    )
    scored = materialize_measured(scored.drop("text"))

    oov_log_prob = math.log10(
        _PSEUDOCOUNT / (model.n_tokens + _PSEUDOCOUNT * (model.n_distinct + 1))
    )
    n_tokens = col("n_words") + 1
    gain = (
        col("common_gain")
        + coalesce("rare_gain", lit(0.0))
        + math.log10(1 + model.n_texts / _PSEUDOCOUNT)
    )
    return null_safe_join(
        scored.drop("rare"),
        _rare_word_gains(scored, model.word_counts),
        ROW_KEY,
        "left",
    ).select(
        col("id").alias(id_col),
        n_tokens.alias("n_tokens"),
        (col("n_common") + coalesce("n_rare", lit(0)) + int(model.n_texts > 0)).alias(
            "n_known"
        ),
        (n_tokens * oov_log_prob + gain).alias("base_score"),
        ((col("learned") + model.end_score) / math.log(10)).alias("score"),
        (col("given") / math.log(10)).alias("vocabulary_score"),
    )


def _rare_word_gains(scored: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Count each document's known rare words and sum their log-probability gain over out-of-vocabulary words."""
    known_words = scored.select(*ROW_KEY, explode("rare").alias("word")).join(
        word_counts, "word"
    )
    gains = known_words.select(
        *ROW_KEY, log10(1 + col("n") / _PSEUDOCOUNT).alias("gain")
    )
    # Duplicate rows inflate the totals. The union adds one null gain per input row, so divide by the null count.
    n_copies = count_if(isnull("gain"))
    return (
        gains.unionByName(scored.select(*ROW_KEY), allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            (count("gain") / n_copies).cast("long").alias("n_rare"),
            (F.sum("gain") / n_copies).alias("rare_gain"),
        )
    )


def _count_words_with_min_frequency(buckets: list, min_frequency: int) -> int:
    return sum(bucket.words for bucket in buckets if bucket.least >= min_frequency)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for texts in (
        batch["text"][block]
        for batch in batches
        for block in blocks(batch["text"], 1 << 22)
    ):
        word_counts = arrays.split_words(pc.ascii_lower(texts))[0].value_counts()
        yield {"word": word_counts.field("values"), "n": word_counts.field("counts")}
        yield {"word": pa.array([_END_TOKEN]), "n": pa.array([len(texts)])}


def _score(
    vocabulary: UnigramVocabulary,
    weights: np.ndarray,
    common_words: pa.Table,
    texts: pa.StringArray,
) -> Columns:
    words, row_indices = arrays.split_words(pc.ascii_lower(texts))
    unique_words, word_ids = arrays.distinct(words)
    trie, word_offsets = _build_word_trie(vocabulary, unique_words)
    model_scores, prior_scores = np.add.reduceat(
        _forward(vocabulary.automaton, trie, weights)[trie.terminals], word_offsets[:-1]
    ).T
    counts = (
        common_words["n"]
        .take(pc.index_in(unique_words, common_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = (counts == 0)[word_ids]

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values[word_ids], len(texts)).astype(float)

    n_words = arrays.sums(row_indices, None, len(texts))
    n_rare = arrays.sums(row_indices, is_rare, len(texts))
    return {
        "n_words": n_words,
        "n_common": n_words - n_rare,
        "common_gain": sum_by_row(np.log10(1 + counts / _PSEUDOCOUNT)),
        "learned": sum_by_row(model_scores),
        "given": sum_by_row(prior_scores),
        "rare": arrays.to_list_array(
            arrays.lengths_to_offsets(n_rare), words.filter(is_rare)
        ),
    }


def _build_word_trie(
    vocabulary: UnigramVocabulary, words: pa.StringArray
) -> tuple[PrefixTrie, np.ndarray]:
    """Split words at forced boundaries; return a trie of the parts (whose marginals multiply) and per-word offsets."""
    parts, word_offsets = vocabulary.seams.cut(
        pc.binary_join_element_wise(" ", words, "")
    )
    return PrefixTrie(parts), word_offsets


def _forward(
    automaton: SuffixAutomaton, trie: PrefixTrie, scores: np.ndarray
) -> np.ndarray:
    """Compute each node's log marginal probability over all segmentations, for each column of ``scores``."""
    log_alpha = np.zeros((len(trie), *scores.shape[1:]))
    for edges in automaton.lattice(trie):
        log_alpha[edges.nodes] = np.logaddexp.reduceat(
            log_alpha[edges.start] + scores[edges.piece], edges.first
        )
    return log_alpha


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: UnigramVocabulary
) -> np.ndarray:
    broadcast_vocab = word_counts.sparkSession.sparkContext.broadcast(vocabulary)
    partial_counts = map_batches(
        word_counts,
        "piece long, uses double",
        partial(_partition_piece_counts, broadcast_vocab),
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(vocabulary.scores)
    )


def _partition_piece_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compute a partition's expected piece counts by propagating word counts backward, weighted by edge posteriors."""
    vocabulary = shared.value
    automaton = vocabulary.automaton
    scores = vocabulary.scores
    piece_counts = np.zeros(len(scores))
    for batch in batches:
        for rows in (batch[block] for block in blocks(batch["word"])):
            trie, word_offsets = _build_word_trie(vocabulary, rows["word"])
            log_alpha = _forward(automaton, trie, scores)
            node_counts = np.bincount(
                trie.terminals,
                np.repeat(rows["n"].to_numpy(), np.diff(word_offsets)),
                len(trie),
            )
            for edges in automaton.lattice(trie, deepest_first=True):
                edge_counts = node_counts[edges.end] * np.exp(
                    log_alpha[edges.start] + scores[edges.piece] - log_alpha[edges.end]
                )
                np.add.at(node_counts, edges.start, edge_counts)
                np.add.at(piece_counts, edges.piece, edge_counts)
    yield {
        "piece": np.flatnonzero(piece_counts),
        "uses": piece_counts[piece_counts > 0],
    }
