"""Token counting with a unigram vocabulary, without materializing the tokens.

The distinct pre-tokens of a block of texts are inserted into a trie. The forward score and token count of the best
segmentation are computed once per node, regardless of how many pre-tokens share that prefix or how often they
occur. A text's count is the sum of the counts stored at its pre-tokens' terminal nodes. Before insertion, pre-tokens
are split at any ``SplitBoundaries``, which no token can cross.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from usagelake.llm import text_arrays as arrays
from usagelake.llm.prefix_trie import TRIE_BLOCK_SIZE, PrefixTrie
from usagelake.llm.rows import sanitize_text
from usagelake.llm.tasks import Columns, with_computed_columns
from usagelake.llm.vocabularies import UnigramVocabulary

# Scores are summed in fixed point (multiples of 2 ** -24) so that ties do not depend on the order of addition.
_SCORE_SCALE = 1 << 24
_NON_OPTIMAL_SENTINEL = np.iinfo(np.int64).max


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the length of each text's most likely segmentation, and ``n_pretokens``.

    A pre-token is a word with its leading spaces. Ties go to the shortest segmentation. Out-of-vocabulary characters
    fall back to one token per byte. Null and empty texts have no tokens, and long texts are not truncated. Duplicate
    rows get equal counts, empty input gives empty output, and existing columns with these two names are replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "n_tokens long, n_pretokens long"
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        schema,
        lambda texts: _count_batch_tokens(broadcast_vocab.value, texts),
        TRIE_BLOCK_SIZE,
    )


def _count_batch_tokens(
    vocabulary: UnigramVocabulary, texts: pa.StringArray
) -> Columns:
    data, offsets = arrays.flatten_bytes(vocabulary.normalise(texts))
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pretokens, pretoken_indices = arrays.distinct(
        arrays.to_binary_array(data, boundaries)
    )

    parts, pretoken_offsets = vocabulary.seams.cut(pretokens)
    trie = PrefixTrie(parts)
    counts = np.add.reduceat(
        _viterbi_token_counts(vocabulary, trie)[trie.terminals], pretoken_offsets[:-1]
    )
    text_offsets = np.searchsorted(boundaries, offsets)
    return {
        "n_tokens": np.diff(
            arrays.lengths_to_offsets(counts[pretoken_indices])[text_offsets]
        ),
        "n_pretokens": np.diff(text_offsets),
    }


def _viterbi_token_counts(
    vocabulary: UnigramVocabulary, trie: PrefixTrie
) -> np.ndarray:
    """Return the number of tokens in the best segmentation of each trie node's prefix."""
    piece_scores = np.round(vocabulary.scores * _SCORE_SCALE).astype(np.int64)
    forward_scores, counts = np.zeros((2, len(trie)), np.int64)
    for edges in vocabulary.automaton.lattice(trie):
        candidate_scores = forward_scores[edges.start] + piece_scores[edges.piece]
        forward_scores[edges.nodes] = np.maximum.reduceat(candidate_scores, edges.first)
        predecessor_counts = np.where(
            candidate_scores == forward_scores[edges.end],
            counts[edges.start],
            _NON_OPTIMAL_SENTINEL,
        )
        counts[edges.nodes] = np.minimum.reduceat(predecessor_counts, edges.first) + 1
    return counts
