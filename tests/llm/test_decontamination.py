import random
from itertools import combinations

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from usagelake.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from usagelake.llm.queries import benchmark_contamination
from usagelake.llm.tables import read_corpus

BENCHMARK_ITEM = prose("item", 30)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def get_contamination_flags(spark, texts, items):
    return [
        row.contaminated
        for row in collect_sorted(
            flag_contaminated(documents(spark, texts), benchmark(spark, items))
        )
    ]


def reference_overlaps(doc: list[str], item: list[str]) -> bool:
    for shift in range(-len(item), len(doc)):
        matches = [
            0 <= i + shift < len(doc) and doc[i + shift] == word
            for i, word in enumerate(item)
        ]
        if any(sum(matches[start : start + 13]) >= 10 for start in range(len(item))):
            return True
    return False


def test_overlap_pairs_match_brute_force_alignment(spark):
    rng = random.Random(0)
    docs, items = (
        [rng.choices("abc", k=rng.randint(10, 30)) for _ in range(n)] for n in (120, 15)
    )
    expected = {
        (d, i)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
        if reference_overlaps(doc, item)
    }
    overlaps_df = find_overlaps(
        documents(spark, list(map(" ".join, docs))),
        benchmark(spark, list(map(" ".join, items))),
    )
    assert {(row.id, row.item_id) for row in overlaps_df.collect()} == expected
    assert 50 < len(expected) < 500


@pytest.mark.parametrize("n_replaced, is_found", [(3, True), (4, False)])
def test_substitution_limit_applies_at_all_positions(spark, n_replaced, is_found):
    words = BENCHMARK_ITEM.split()[:13]
    position_sets = combinations(range(13), n_replaced)
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(words))
        for positions in position_sets
    ]
    assert set(get_contamination_flags(spark, texts, [" ".join(words)])) == {is_found}


def test_span_uses_code_point_offsets_and_ignores_case_and_punctuation(spark):
    passage = BENCHMARK_ITEM.upper().replace(" ", ",\n“")
    text = f"😀 é {prose(1, 100_000)} {passage}! {prose(2, 9)}"
    (span,) = find_overlaps(
        documents(spark, [text, text], [7, 7]),
        benchmark(spark, [BENCHMARK_ITEM, BENCHMARK_ITEM], [3, 3]),
    ).collect()
    assert (
        span.id,
        span.item_id,
        text[span.start : span.end],
        span.n_tokens,
        span.item_share,
    ) == (7, 3, passage, 30, 1)


def test_short_items_require_full_match_and_items_below_min_length_are_ignored(spark):
    texts = [
        "x one two three four five six y",
        "x one two three four five seven y",
        "is it true",
    ]
    assert get_contamination_flags(
        spark, texts, ["one two three four five six", "is it true"]
    ) == [True, False, False]


def test_scripts_without_spaces_are_compared_by_character(spark):
    item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    assert get_contamination_flags(
        spark, [f"前面{item.replace('洪', '水')}后面", item[:8]], [item]
    ) == [True, False]


def test_overlaps_do_not_cross_document_boundaries(spark):
    words = BENCHMARK_ITEM.split()
    docs = documents(spark, [" ".join(words[i : i + 9]) for i in (0, 9, 18)]).coalesce(
        1
    )
    assert find_overlaps(docs, benchmark(spark, [BENCHMARK_ITEM])).isEmpty()


def test_repetitive_text_avoids_quadratic_comparisons(spark):
    assert get_contamination_flags(
        spark, ["0 1 " * 3_000, "0 2 " * 3_000], ["0 1 " * 20_000]
    ) == [True, False]


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    docs = documents(
        spark,
        [BENCHMARK_ITEM, "clean", BENCHMARK_ITEM, "tidy", None],
        [1, 1, None, None, None],
    )
    clean_df = drop_contaminated(
        docs, benchmark(spark, [BENCHMARK_ITEM, None, ""], [None, 1, 2])
    )
    assert {row.text for row in clean_df.collect()} == {"clean", "tidy", None}


def test_empty_benchmark_flags_nothing(spark):
    assert not any(
        get_contamination_flags(spark, [*EDGE_CASE_TEXTS, BENCHMARK_ITEM], [])
    )


def test_flags_verbatim_sample_passages_with_few_extra_matches(
    spark, medium_inputs, sample_texts
):
    items = [
        " ".join(row.text.split())
        for row in read_corpus(spark, medium_inputs, "benchmark").collect()
    ]
    normalized_texts = {
        doc_id: " ".join(text.split()) for doc_id, text in sample_texts.items()
    }
    verbatim_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, medium_inputs)
        .filter("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_rejects_masks_that_could_miss_overlaps():
    assert OverlapRule(window=13, max_substitutions=1, masks=("111111",)).reach == 7
    with pytest.raises(ValueError, match="miss some overlaps"):
        OverlapRule(window=13, max_substitutions=1, masks=("1111111",))
