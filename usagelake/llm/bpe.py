"""Exact byte-level BPE encoding and decoding, using dynamic programming over prefixes to encode.

Two tokens are compatible if BPE encodes their concatenation as the same two tokens. A token sequence is a valid
encoding if and only if all adjacent tokens are compatible. Of the tokens that end a prefix, exactly one is therefore
compatible with the last token of the preceding prefix. That token is stored for every prefix, and the encoding is
recovered by backtracking. No merges are applied, and the running time is linear in the pre-token length.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from usagelake.functions.quoting import column_named
from usagelake.llm import text_arrays as arrays
from usagelake.llm.byte_pretokens import PreTokenizer
from usagelake.llm.prefix_trie import (
    ROOT,
    TRIE_BLOCK_SIZE,
    PrefixTrie,
    SplitBoundaries,
    SuffixAutomaton,
)
from usagelake.llm.rows import sanitize_text
from usagelake.llm.tasks import Columns, with_computed_columns

_NO_MERGE = np.iinfo(np.int64).max
# The deep trie levels of a very long pre-token have too few pairs to benefit from vectorization.
_SMALL_PAIR_COUNT = 32


class ByteBpe:
    """A byte-level BPE tokenizer that loads a ``tokenizers`` JSON file and matches that library's ids and decoding.

    Special tokens in the input are recognized, but none are added. Truncation and padding are ignored. Configs that
    require a normalizer, a different pre-tokenizer or another BPE variant are rejected.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_bpe(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        to_bytes = _byte_alphabet()
        token_bytes = {
            id_: token.translate(to_bytes).encode("latin-1", "replace")
            for token, id_ in vocabulary.items()
        }
        token_bytes |= {id_: token.encode() for token, id_ in special_tokens.items()}
        self._spellings = pa.array(
            [token_bytes.get(id_, b"") for id_ in range(max(token_bytes) + 2)],
            pa.binary(),
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        triples = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = _MergeRules(
            *np.array(triples, np.int64).reshape(-1, 3).T, n_tokens=len(self._spellings)
        )
        reachable_ids = [
            *(vocabulary[chr(code_point)] for code_point in to_bytes),
            *self._merges.reachable().tolist(),
        ]
        self._automaton = SuffixAutomaton(
            {token_bytes[id_]: id_ for id_ in reachable_ids}
        )
        self._seams = SplitBoundaries(self._spellings)
        self._pretokenizer = PreTokenizer(special_tokens)
        self._special_ids = np.array(list(special_tokens.values()), np.int64)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        pretokens, text_offsets = self._pretokenizer.split(texts)
        unique_pretokens, inverse = arrays.distinct(pretokens)
        segments, pretoken_offsets = self._seams.cut(unique_pretokens)
        trie = PrefixTrie(segments)
        last_ids, backptrs, counts = self._last_tokens(trie)

        special_idx = (
            pc.index_in(segments, self._spellings.take(self._special_ids))
            .fill_null(-1)
            .to_numpy()
        )
        nodes = trie.terminals[special_idx >= 0]
        last_ids[nodes], backptrs[nodes], counts[nodes] = (
            self._special_ids[special_idx[special_idx >= 0]],
            ROOT,
            1,
        )

        token_ids = _backtrack_token_ids(trie.terminals, last_ids, backptrs, counts)
        encoded = arrays.to_list_array(
            token_ids.offsets.to_numpy()[pretoken_offsets], token_ids.values
        ).take(inverse)
        return arrays.to_list_array(
            encoded.offsets.to_numpy()[text_offsets], encoded.values
        )

    def decode(self, encoded: pa.ListArray) -> pa.StringArray:
        ids = encoded.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        data, offsets = arrays.flatten_bytes(
            self._spellings.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        )
        joined = arrays.to_binary_array(
            data, offsets[arrays.lengths_to_offsets(encoded.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode("utf-8", "replace") for text in joined.to_pylist()],
            pa.string(),
        )

    def _last_tokens(self, trie: PrefixTrie) -> np.ndarray:
        """Return each prefix's last token id, backpointer to the prefix before that token, and token count."""
        last_ids, backptrs, counts = dp_table = np.zeros((3, len(trie)), np.int64)
        cached_compatible = lru_cache(1 << 18)(
            lambda *pair: self._merges.compatible(*np.array(pair)[:, None])[0]
        )
        for edges in self._automaton.lattice(trie):
            prev_ids = last_ids[edges.start]
            if len(prev_ids) > _SMALL_PAIR_COUNT:
                pairs, inverse = arrays.distinct(pa.array(prev_ids << 32 | edges.piece))
                is_compatible = self._merges.compatible(
                    *np.divmod(pairs.to_numpy(), 1 << 32)
                )[inverse]
            else:
                is_compatible = np.array(
                    list(
                        map(cached_compatible, prev_ids.tolist(), edges.piece.tolist())
                    )
                )
            is_compatible |= edges.start == ROOT
            last_ids[edges.nodes], backptrs[edges.nodes] = (
                edges.piece[is_compatible],
                edges.start[is_compatible],
            )
            counts[edges.nodes] = counts[backptrs[edges.nodes]] + 1
        return dp_table


class _MergeRules:
    """BPE merge rules in rank order. Each rule combines ``left`` and ``right`` into ``merged``."""

    def __init__(
        self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, n_tokens: int
    ):
        self._merged = merged
        self._made_at, self._left, self._right = np.full((3, n_tokens), -1)
        self._made_at[merged], self._left[merged], self._right[merged] = (
            np.arange(len(merged)),
            left,
            right,
        )
        in_order = (
            np.maximum(self._made_at[left], self._made_at[right])
            < self._made_at[merged]
        )
        if len(np.unique(merged)) < len(merged) or not in_order.all():
            raise ValueError(
                "Every token must be made by one merge, after the merges that make its two parts."
            )
        pairs = np.append(left << 32 | right, _NO_MERGE)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = _NO_MERGE
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge with a rank below ``until``.

        The merges that built the tokens are undone in reverse order. At each step, the two boundary tokens must not
        have a merge that takes priority over the one that consumed either of them. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            pairs = left << 32 | right
            pair_idx = np.searchsorted(self._pairs, pairs)
            crosses_boundary = (self._pairs[pair_idx] == pairs) & (
                self._ranks[pair_idx] < until
            )
            is_compatible[pending[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~crosses_boundary & (undo_left | (right_rank >= 0)))
            until = np.where(undo_left, left_rank, right_rank + 1)[active]
            left = np.where(undo_left, self._right[left], left)[active]
            right = np.where(undo_left, right, self._left[right])[active]
            pending = pending[active]
        return is_compatible

    def reachable(self) -> np.ndarray:
        """Return the merged tokens that encode to themselves. The rest are always preempted by an earlier merge."""
        tokens = self._merged
        left = self._left[tokens]
        right = self._right[tokens]
        is_reachable = np.ones(len(self._made_at), bool)
        is_reachable[tokens] = self.compatible(left, right, until=self._made_at[tokens])
        while (
            has_unreachable_part := is_reachable[tokens]
            & ~(is_reachable[left] & is_reachable[right])
        ).any():
            is_reachable[tokens[has_unreachable_part]] = False
        return tokens[is_reachable[tokens]]


def encode(docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column with the full encoding of each text. Null or empty text yields an empty array.

    Ties go to the leftmost merge. Duplicate rows get identical ids, empty input returns an empty DataFrame, and an
    existing ``token_ids`` column is overwritten.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.StringArray) -> Columns:
        return {"token_ids": tokenizer_bc.value.encode(texts)}

    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        "token_ids array<int>",
        encode_batch,
        TRIE_BLOCK_SIZE,
    )


def decode(df: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids") -> DataFrame:
    """Add a ``decoded`` column with the text for each array of token ids, including special tokens.

    Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array yields an empty string.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    ids = coalesce(column_named(ids_col), array()).cast("array<long>")
    return with_computed_columns(
        df,
        ids,
        "decoded string",
        lambda batch: {"decoded": tokenizer_bc.value.decode(batch)},
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, so an export can be checked for a lossless round trip.

    Also adds ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format that training loaders read.
    Edge cases and column name collisions are handled as in ``encode``, so null text decodes to an empty string.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip_batch(texts: pa.StringArray) -> Columns:
        ids = tokenizer_bc.value.encode(texts)
        packed = arrays.to_binary_array(
            ids.values.to_numpy().astype("<u4").view(np.uint8),
            4 * ids.offsets.to_numpy(),
        )
        return {
            "token_ids": ids,
            "packed_ids": packed,
            "decoded": tokenizer_bc.value.decode(ids),
        }

    schema = "token_ids array<int>, packed_ids binary, decoded string"
    return with_computed_columns(
        docs, sanitize_text(text_col), schema, round_trip_batch, TRIE_BLOCK_SIZE
    )


def _backtrack_token_ids(
    terminals: np.ndarray,
    last_ids: np.ndarray,
    backptrs: np.ndarray,
    counts: np.ndarray,
) -> pa.ListArray:
    offsets = arrays.lengths_to_offsets(counts[terminals])
    ids = np.empty(offsets[-1], np.int32)
    nodes, positions = terminals, offsets[1:] - 1
    while len(nodes):
        ids[positions] = last_ids[nodes]
        nodes = backptrs[nodes]
        active = nodes != ROOT
        nodes = nodes[active]
        positions = positions[active] - 1
    return arrays.to_list_array(offsets, ids)


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible bytes map to themselves; the rest use code points above U+00FF."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(remapped, start=256))


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    variant_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    model_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, variant_options))
        and not config["normalizer"]
    )
    pretokenizer_supported = pretokenizer.get(
        "type"
    ) == "ByteLevel" and pretokenizer.get("use_regex", True)
    added_tokens_supported = not any(
        token[option] for token in config["added_tokens"] for option in token_options
    )
    if (
        not (model_supported and pretokenizer_supported and added_tokens_supported)
        or pretokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without a normaliser or a prefixed blank."
        )
