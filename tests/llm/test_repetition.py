from collections import Counter

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    make_random_texts,
    prose,
    split_words,
)
from usagelake.llm.queries import repetition_quality
from usagelake.llm.repetition import QualityRules, measure_repetition
from usagelake.sources.inputs import input_location


def count_line_chars(lines):
    return sum(len(line.strip(" \t\r\x0b\x0c")) for line in lines)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(
            {
                i + offset
                for i, window in enumerate(windows)
                if counts[window] > 1
                for offset in range(8)
            }
        ),
        "line_coverage": count_line_chars(duplicate_lines)
        / max(count_line_chars(lines), 1),
    }
    for n in QualityRules().max_ngram_coverage:
        first_seen = {}
        repeat_starts = [
            i
            for i in range(len(words) - n + 1)
            if first_seen.setdefault(tuple(words[i : i + n]), i) < i
        ]
        covered_positions = {i + offset for i in repeat_starts for offset in range(n)}
        metrics[f"ngram_coverage_{n}"] = sum(
            len(words[i]) for i in covered_positions
        ) / max(metrics["word_chars"], 1)
    return metrics


def test_metrics_match_reference_implementation(spark, sample_texts):
    repetitive_texts = make_random_texts(
        ["a ", "a ", "A\t", "é#\n", "\n", "<b> b "], 300, 60
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *repetitive_texts[:20],
        *list(sample_texts.values())[:200],
    ]
    for text, row in zip(
        texts, collect_sorted(measure_repetition(documents(spark, texts)))
    ):
        expected = reference_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected), text


def test_each_rule_enforces_its_threshold(spark):
    repeated_span = prose("run", 15)
    cases = {
        prose(1, 19): ["few_words"],
        prose(1, 20): [],
        f"{repeated_span} {prose(2, 70)} {repeated_span}": [],
        f"{repeated_span} {prose(2, 69)} {repeated_span}": ["repeat_words"],
        " ".join(f"click here {word}" for word in prose(3, 40).split()): [
            "ngram_coverage_2"
        ],
        "\n".join(f"{'advertisement' * 2}\n{prose(n, 4)}" for n in range(10)): [
            "line_coverage"
        ],
        prose(4, 40).replace(" ", "## "): ["symbols"],
    }
    for failed_rules, row in zip(
        cases.values(),
        collect_sorted(measure_repetition(documents(spark, list(cases)))),
    ):
        assert (row.failed_rules, row.kept) == (failed_rules, not failed_rules)
        assert row.base_failed == (failed_rules in (["few_words"], ["repeat_words"]))


def test_quality_filter_agrees_with_labels(spark, large_inputs):
    labels_df = spark.read.parquet(input_location(large_inputs, "labels"))
    joined_df = repetition_quality(spark, large_inputs).join(labels_df, "doc_id")
    pass_rates = dict(
        joined_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.25
