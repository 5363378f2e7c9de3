import hashlib
import json
import random
import struct
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
    make_texts_without_spaces,
)
from usagelake.llm.bpe import ByteBpe, decode, encode
from usagelake.llm.queries import BYTE_BPE_FILE, bpe_round_trip
from usagelake.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="module")
def ours() -> ByteBpe:
    return ByteBpe(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))


def assert_same_ids(tokenizer, reference, texts):
    encoded = tokenizer.encode(pa.array(texts))
    for text, ids, expected in zip(
        texts,
        encoded.to_pylist(),
        reference.encode_batch(texts, add_special_tokens=False),
    ):
        assert ids == expected.ids, ascii(text[:200])
    assert tokenizer.decode(encoded).to_pylist() == texts


def test_contractions_whitespace_and_special_tokens_match_reference(ours, library):
    parts = [
        *"' s t re ve m ll d S l a 7 ½ . é 語 😀 <|endoftext|> <| |>".split(),
        "  ",
        *" \n\t\xa0\x1c",
    ]
    assert_same_ids(ours, library, make_random_texts(parts, 20_000, 9))


def test_code_point_classification_matches_reference(ours, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), 0xE0001, sys.maxunicode]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    assert_same_ids(ours, library, texts)


def test_long_pretokens(ours, library):
    random_letters = "".join(random.Random(1).choices("etaoinshr", k=3000))
    assert_same_ids(
        ours,
        library,
        ["a" * 70_001, "-" * 777, " " * 500, "0" * 333, "語" * 400, random_letters],
    )
    assert_same_ids(ours, library, make_texts_without_spaces(200_000))


@pytest.mark.parametrize("seed", range(5))
def test_random_merge_rules_including_unreachable_merges(tmp_path, seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    reference = Tokenizer(
        models.BPE(
            {token: id_ for id_, token in enumerate(alphabet + tokens[3:])}, merges
        )
    )
    reference.pre_tokenizer, reference.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    reference.save(path := str(tmp_path / "tokenizer.json"))
    assert_same_ids(ByteBpe(path), reference, make_random_texts(tokens, 2000, 6))


def test_rejects_unsupported_tokenizer(tmp_path, library):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(json.loads(library.to_str()) | {"normalizer": {"type": "NFC"}})
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe(str(path))


def test_edge_case_texts_round_trip(spark, ours):
    rows = collect_sorted(decode(encode(documents(spark, EDGE_CASE_TEXTS), ours), ours))
    assert [row.decoded for row in rows] == [text or "" for text in EDGE_CASE_TEXTS]
    assert rows[0].token_ids == rows[1].token_ids == []


def test_decoding_arbitrary_ids_matches_reference(spark, ours, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([*range(94, 256), 50256, 60000], k=rng.randint(0, 8))
        for _ in range(300)
    ]
    ids_df = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "n long, token_ids array<int>",
    )
    expected = library.decode_batch(id_lists, skip_special_tokens=False)
    assert [row.decoded for row in collect_sorted(decode(ids_df, ours))] == [
        *expected,
        "",
        "a",
    ]


def test_sample_digests_match_reference(spark, medium_inputs, sample_texts, library):
    rows = bpe_round_trip(spark, medium_inputs).collect()
    assert len(rows) == len(sample_texts)
    for doc_id, *result in rows:
        ids = library.encode(sample_texts[doc_id], add_special_tokens=False).ids
        payloads = (struct.pack(f"<{len(ids)}I", *ids), sample_texts[doc_id].encode())
        assert result == [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]
