import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    lower_ascii,
    prose,
    split_words,
)
from usagelake.llm.lattice_lm import score_documents, train_lattice_model
from usagelake.llm.queries import lattice_scores


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def expected_base_scores(text, counts):
    total = counts.total() + 0.5 * (len(counts) + 1)
    tokens = tokenize(text)
    score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def enumerate_segmentations(word: bytes, piece_ids: dict[bytes, int]):
    if not word:
        yield []
    for end in (end for end in range(1, len(word) + 1) if word[:end] in piece_ids):
        yield from (
            [piece_ids[word[:end]], *rest]
            for rest in enumerate_segmentations(word[end:], piece_ids)
        )


def get_lattice_paths(word: str, vocabulary):
    return list(
        enumerate_segmentations(
            f" {word}".encode(),
            {piece: index for index, piece in enumerate(vocabulary.pieces)},
        )
    )


def test_scores_marginalize_over_all_segmentations(spark, vocabulary):
    texts = [None, "The other\tthing", "éte 語 😀 then the"]
    model = train_lattice_model(documents(spark, texts[:2]), vocabulary)
    for text, row in zip(
        texts, collect_sorted(score_documents(documents(spark, texts), model))
    ):
        lattices = [get_lattice_paths(word, vocabulary) for word in tokenize(text)[:-1]]
        model_score, vocabulary_score = (
            sum(
                math.log10(sum(math.exp(scores[path].sum()) for path in paths))
                for paths in lattices
            )
            for scores in (model.piece_scores, vocabulary.scores)
        )
        assert (row.score, row.vocabulary_score) == pytest.approx(
            (model_score + model.end_score / math.log(10), vocabulary_score)
        )


def test_training_interpolates_expected_piece_counts(spark, vocabulary):
    text = "there the there then"
    piece_counts = np.zeros(len(vocabulary.pieces))
    for word in text.split():
        paths = get_lattice_paths(word, vocabulary)
        weights = np.exp([vocabulary.scores[path].sum() for path in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            np.add.at(piece_counts, path, weight)
    model = train_lattice_model(
        documents(spark, [text]), vocabulary, corpus_weight=0.25
    )
    piece_probs = np.exp(model.piece_scores) / (1 - math.exp(model.end_score))
    assert np.allclose(
        piece_probs,
        0.75 * np.exp(vocabulary.scores) + 0.25 * piece_counts / piece_counts.sum(),
        atol=0,
    )
    assert piece_probs.sum() == pytest.approx(1)


@pytest.mark.parametrize("max_common_words", [0, 5, 10_000])
def test_word_scores_are_independent_of_broadcast_size_and_doc_ids(
    spark, vocabulary, max_common_words
):
    train_texts = [*EDGE_CASE_TEXTS, "a a a a b b c " + "long" * 20, prose(1, 30)]
    rows = [
        *enumerate([*train_texts, "a c unseen"]),
        (1, "b c"),
        (1, "b c"),
        (None, "c c"),
        (None, "a"),
    ]
    model = train_lattice_model(
        documents(spark, train_texts), vocabulary, max_common_words=max_common_words
    )
    assert len(model.common_words) <= max_common_words

    ids, texts = zip(*rows)
    actual = [
        tuple(row[:4])
        for row in score_documents(documents(spark, texts, ids), model).collect()
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    for doc_id, text in rows:
        actual.remove((doc_id, *expected_base_scores(text, counts)))
    assert not actual


def test_empty_training_set_yields_no_known_tokens(spark, vocabulary):
    model = train_lattice_model(documents(spark, []), vocabulary)
    (row,) = score_documents(documents(spark, ["two words"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert -math.inf < row.score < 0


def test_held_out_documents_are_excluded_from_training_and_score_above_baseline(
    spark, medium_inputs, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in sample_texts.keys() - held_out_ids
        for token in tokenize(sample_texts[doc_id])
    )
    rows = lattice_scores(spark, medium_inputs).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {counts.total()}
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_base_scores(
            sample_texts[row.doc_id], counts
        )
    assert (
        np.mean([row.score > row.vocabulary_score for row in rows if row.held_out])
        > 0.95
    )
