"""Scored subword vocabularies loaded from public tokenizer files. No tokenizer is trained here."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from usagelake.llm.prefix_trie import SplitBoundaries, SuffixAutomaton

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Rank offset in the Zipf-Mandelbrot law.
_RANK_SHIFT = 2.7
# Byte-fallback tokens for unknown characters score this far below the rarest piece, as in SentencePiece.
_FALLBACK_PENALTY = 10.0


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(folder, name)


class UnigramVocabulary:
    """The ``pieces`` of a SentencePiece model as bytes, with natural log probabilities as ``scores``.

    Unigram model scores are used as is. A BPE model scores its pieces by negated merge rank rather than probability,
    so the ranks are converted to probabilities using Zipf's law. Any missing single bytes are added as fallback pieces.
    """

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        pieces = [
            piece.replace(_SPACE_MARKER, " ").encode()
            for piece in model.id_to_piece(piece_ids)
        ]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"{path} has pieces that span several words.")
        scores = _log_probabilities(np.array(model.get_score(piece_ids)))
        fallbacks = sorted({bytes([byte]) for byte in range(256)}.difference(pieces))

        self.pieces = pieces + fallbacks
        self.scores = np.append(
            scores, np.full(len(fallbacks), scores.min() - _FALLBACK_PENALTY)
        )
        self.automaton = SuffixAutomaton(
            {piece: index for index, piece in enumerate(self.pieces)}
        )
        self.seams = SplitBoundaries(pa.array(self.pieces, pa.binary()))

    def normalise(self, texts: pa.StringArray) -> pa.StringArray:
        """Apply the model's text normalisation, which usually adds a leading space."""
        return pc.replace_substring(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.string()),
            _SPACE_MARKER,
            " ",
        )


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if (scores != scores.round()).any():
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    weights = 1 / (ranks + _RANK_SHIFT)
    return np.log(weights / weights.sum())
