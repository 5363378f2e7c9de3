"""Tests for secret scanning. All credentials in this module are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
)
from usagelake.llm.queries import secret_spans
from usagelake.llm.secret_scan import (
    BASE_KINDS,
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
)

SECRET_PATTERNS = (
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("AKIA[A-Z0-9]+", 0, 20),
    ("[0-9a-f]+", 0, 24),
)


def reference_base_spans(text):
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (BASE_KINDS[kind_index], start, end) for start, kind_index, end in sorted(spans)
    ]


def random_string(characters, length, seed=0):
    return "".join(random.Random(seed).choices(characters.alphabet, k=length))


def test_known_patterns_match_reference_regex_search(spark):
    keywords = ["token", "PassWord", "api_key", "APIKEY", "ſecret", "toKen"]
    fragments = [
        *keywords,
        "=",
        " = ",
        '": "',
        "'",
        " ",
        "😀",
        "\n",
        "abc",
        "AKIA",
        "Q7Q7Q7Q7",
        "0123456789ab",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "é token=abcdef " * 20_000,
        *make_random_texts(fragments, 3000, 14),
    ]
    rows = collect_sorted(find_secrets(documents(spark, texts)))
    for text, row in zip(texts, rows):
        assert [
            tuple(span) for span in row.secrets if span.kind in BASE_KINDS
        ] == reference_base_spans(text), text
    assert {span.kind for row in rows for span in row.secrets} >= set(BASE_KINDS)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_per_window_recomputation(spark, characters):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    size = characters.window
    texts = [
        "0" * size,
        "0" * 99,
        *make_random_texts([*characters.alphabet, "00000000", "121212"], 200, 60),
    ]
    rows = collect_sorted(
        documents(spark, texts).select(
            "doc_id", max_window_entropy(col("text"), characters)
        )
    )
    expected = [
        max(
            (entropy(text[i : i + size]) for i in range(len(text) - size + 1)),
            default=None,
        )
        for text in texts
    ]
    assert [row[1] for row in rows] == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_detects_random_keys_with_correct_character_class(spark, characters):
    texts = [f"😀 key {random_string(characters, 40, seed)}." for seed in range(100)]
    rows = find_secrets(documents(spark, texts)).collect()
    assert (
        sum((characters.kind, 6, 46) in map(tuple, row.secrets) for row in rows) >= 98
    )


@pytest.mark.parametrize(
    "length, recall", [(20, 0.93), (23, 0.96), (24, 0.96), (32, 0.99), (40, 0.99)]
)
def test_lowercase_alphanumeric_keys_of_at_least_window_length_are_detected_once(
    spark, length, recall
):
    rng = random.Random(length)
    keys = [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=length))
        for _ in range(1000)
    ]
    rows = find_secrets(documents(spark, [f"key {key}." for key in keys])).collect()
    n_detected = sum(
        [span[1:] for span in row.secrets].count((4, 4 + length)) == 1 for row in rows
    )
    assert n_detected >= recall * len(keys)


def test_long_lowercase_words_are_not_flagged(spark):
    words = [
        "quickbrownfoxjumpsoverlazydog",
        "quickbrownfoxjumpsover2024",
        "/srv/quickbrownfoxjumpsover/v2",
    ]
    assert [row.secrets for row in find_secrets(documents(spark, words)).collect()] == [
        []
    ] * 3


def test_detects_key_inside_low_entropy_padding(spark):
    text = "z" * 500 + random_string(CHARACTER_CLASSES[2], 30) + "z" * 500
    assert list(map(tuple, find_secrets(documents(spark, [text])).first().secrets)) == [
        ("entropy_mixed", 0, 1030)
    ]


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns(spark):
    false_positives = [
        "QuickBrownFoxJumpsOverLazyDog",
        "/usr/lib/python3/quick-brown_fox/v2/jumped",
        "90817263545463728190",
        "sha256-" + random_string(CHARACTER_CLASSES[2], 43),
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    docs_df = documents(spark, [*false_positives, "AKIA" + "QWZ7RT5UY" + "EXAMPLE"])
    assert [
        [span.kind for span in row.secrets]
        for row in collect_sorted(find_secrets(docs_df))
    ] == [[]] * 5 + [["access"]]
    assert all(
        row.secrets[-1].kind.startswith("entropy")
        for row in find_secrets(docs_df, allow_list=()).collect()
    )


def test_handles_very_long_candidates(spark):
    texts = [
        "ab-Cd/" * 50_000,
        "a" * 300_000,
        random_string(CHARACTER_CLASSES[2], 50_000),
    ]
    kinds = [
        {span.kind for span in row.secrets}
        for row in collect_sorted(find_secrets(documents(spark, texts)))
    ]
    assert kinds == [set(), {"hex"}, {"entropy_mixed"}]


def test_scans_sample_corpus_without_python_udfs_or_shuffle(
    spark, medium_inputs, sample_texts
):
    result_df = secret_spans(spark, medium_inputs)
    for row in result_df.collect():
        spans = [
            ":".join(map(str, span))
            for span in reference_base_spans(sample_texts[row.doc_id])
        ]
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in spans) for kind in BASE_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
