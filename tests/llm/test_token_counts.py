import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
    make_texts_without_spaces,
)
from usagelake.llm.prefix_trie import ROOT, PrefixTrie, SplitBoundaries
from usagelake.llm.queries import SCORED_PIECES_FILE, unigram_token_counts
from usagelake.llm.token_counts import count_tokens
from usagelake.llm.vocabularies import UnigramVocabulary, resolve_tokenizer_path


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(SCORED_PIECES_FILE))


def viterbi_count(text: bytes, scores: dict[bytes, int]) -> int:
    """Count tokens with a Viterbi search over the whole text, without pre-tokenization or a trie."""
    best = [(0, 0)]
    for end in range(1, len(text) + 1):
        starts = (
            start for start in range(max(0, end - 48), end) if text[start:end] in scores
        )
        best.append(
            max(
                (best[start][0] + scores[text[start:end]], best[start][1] - 1)
                for start in starts
            )
        )
    return -best[-1][1]


def test_trie_has_one_node_per_distinct_prefix():
    strings = [
        text.encode()
        for text in ["", *make_random_texts(["a", "b", "\x00", "é"], 500, 6)]
    ]
    trie = PrefixTrie(pa.array(strings))
    assert len(trie) == len(
        {value[:end] for value in strings for end in range(len(value) + 1)}
    )

    def get_prefix(node):
        return (
            b""
            if node == ROOT
            else get_prefix(trie.parent[node]) + bytes([trie.byte[node]])
        )

    assert list(map(get_prefix, trie.terminals)) == strings


def test_splits_only_at_byte_pairs_absent_from_all_pieces():
    segments, offsets = SplitBoundaries(pa.array([b"abc", b"d", b"aa"])).cut(
        pa.array([b"aabcdab", b"", b"c", b"cba"])
    )
    assert segments.to_pylist() == [b"aabc", b"d", b"ab", b"c", b"c", b"b", b"a"]
    assert offsets.tolist() == [0, 3, 3, 4, 7]


def test_trie_depth_is_bounded_for_texts_without_spaces(vocabulary):
    segments, _ = vocabulary.seams.cut(pa.array(make_texts_without_spaces(100_000)))
    assert PrefixTrie(segments).depth.max() < 500


def test_unigram_model_counts_match_sentencepiece(spark, tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        """Serialize one piece of a SentencePiece model protobuf. The model type defaults to unigram."""
        fields = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    # The pieces and their scores are synthetic.
    rng = random.Random(0)
    path = tmp_path / "unigram.model"
    pieces = sorted(
        {
            "▁",
            *"abc",
            *(
                prefix + text
                for text in make_random_texts("abc", 40, 4)
                for prefix in ("", "▁")
            ),
        }
    )
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(piece, -rng.uniform(1, 9), 1) for piece in pieces)
    )
    texts = make_random_texts("aabbcc ", 300, 30)
    rows = collect_sorted(
        count_tokens(documents(spark, texts), UnigramVocabulary(str(path)))
    )
    assert [row.n_tokens for row in rows] == list(
        map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
    )


def test_counts_match_reference_viterbi(spark, vocabulary, library, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 2000,
        " " * 99 + "indented",
        *make_texts_without_spaces(3000),
        *list(sample_texts.values())[:20],
    ]
    scores = {
        piece: round(score * 2**24)
        for piece, score in zip(vocabulary.pieces, vocabulary.scores)
    }
    expected = [
        viterbi_count(library.normalize(text or "").replace("▁", " ").encode(), scores)
        for text in texts
    ]
    assert [
        row.n_tokens
        for row in collect_sorted(count_tokens(documents(spark, texts), vocabulary))
    ] == expected
    assert expected[:2] == [0, 0]


def test_common_words_are_single_tokens_and_unknown_characters_use_byte_fallback(
    spark, vocabulary
):
    rows = collect_sorted(
        count_tokens(
            documents(spark, ["the house of the people", "the\U00010348"]), vocabulary
        )
    )
    assert [(row.n_tokens, row.n_pretokens) for row in rows] == [(5, 5), (5, 1)]


def test_sample_corpus_token_count_approximates_sentencepiece(
    spark, medium_inputs, sample_texts, library
):
    total = sum(
        row.n_tokens for row in unigram_token_counts(spark, medium_inputs).collect()
    )
    assert total == pytest.approx(
        sum(map(len, library.encode(list(sample_texts.values())))), rel=0.03
    )
