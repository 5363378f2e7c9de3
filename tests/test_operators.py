"""Test the distributed operators against plain Python references, with rows spread across multiple tasks."""

import json
import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.samples import at, make_df, values
from usagelake.operators.components import find_connected_components
from usagelake.operators.history import as_of_join, build_version_history
from usagelake.operators.joins import (
    skew_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from usagelake.operators.json_text import with_parsed_json
from usagelake.operators.numbering import with_row_number, sort_into_blocks
from usagelake.operators.sessions import aggregate_activity_intervals, merge_intervals
from usagelake.operators.surrogate_keys import (
    DimensionLookup,
    dangling_keys,
    dimension,
    build_fact_rows,
    with_surrogate_keys,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_row_numbers_follow_sort_order_across_blocks(spark):
    names = [None, *sorted(f"{number * 7919 % 1000}é" for number in range(1000))]
    df = make_df(
        spark,
        "name STRING",
        *((name,) for name in random.Random(1).sample(names, len(names))),
    )
    assert sort_into_blocks(df, ["name"]).select("_block").distinct().count() == 8
    assert values(with_row_number(df, ["name"], "key", start=2**40)) == list(
        enumerate(names, 2**40)
    )


def test_dimension_has_one_row_per_distinct_combination(spark):
    source_df = make_df(
        spark,
        "code STRING, colour STRING",
        ("b", "red"),
        (None, "red"),
        ("b", None),
        ("b", "red"),
    )
    dim_df = dimension(source_df, "part", ["code"], ["colour"])
    assert dim_df.columns == ["part_key", "code", "colour"]
    assert values(dim_df) == [(1, None, "red"), (2, "b", None), (3, "b", "red")]


def test_dimension_lookups_preserve_facts_and_never_match_nulls(spark):
    parts_df = make_df(spark, "part_key BIGINT, code STRING", (1, None), (2, "b"))
    facts_df = make_df(spark, "part STRING", ("b",), ("b",), ("B",), (None,))
    keyed_df = with_surrogate_keys(
        facts_df,
        {
            "part_key": DimensionLookup(parts_df, {"part": "code"}),
            "size_key": length("part"),
        },
    )
    assert values(keyed_df) == [(None, -1, -1), ("B", -1, 1), ("b", 2, 1), ("b", 2, 1)]


def test_fact_rows_replace_source_columns_with_surrogate_keys(spark):
    parts_df = make_df(spark, "part_key BIGINT, code STRING", (2, "b"))
    source_df = make_df(spark, "part STRING, shop INT, amount INT", ("b", 7, 10))
    fact_df = build_fact_rows(
        source_df,
        {"part_key": DimensionLookup(parts_df, {"part": "code"}), "shop_key": "shop"},
    )
    assert fact_df.first().asDict() == {"shop_key": 7, "amount": 10, "part_key": 2}


def test_dangling_keys_ignores_null_and_unknown_member_keys(spark):
    facts_df = make_df(spark, "key INT", (1,), (2,), (2,), (-1,), (None,))
    assert values(dangling_keys(facts_df, make_df(spark, "key INT", (1,)), "key")) == [
        (2, 2)
    ]


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        skew_join(make_df(spark, "key INT"), make_df(spark, "key BIGINT"), ["key"])


def test_null_safe_joins_match_null_only_with_null(spark):
    df = make_df(spark, "key STRING", (None,), ("",), ("a",))
    keys_df = make_df(spark, "key STRING", (None,), (None,))
    assert values(null_safe_semi_join(df, keys_df, ["key"])) == [None]
    assert values(null_safe_anti_join(df, keys_df, ["key"])) == ["", "a"]


@pytest.mark.parametrize("seed", range(2))
def test_sessionization_matches_sequential_reference(spark, seed):
    rng = random.Random(seed)
    gap = timedelta(minutes=30)
    steps = [
        timedelta(0),
        timedelta(minutes=7),
        gap,
        gap + timedelta(microseconds=1),
        timedelta(days=2),
    ]
    rows, expected = [], []
    for key in "abc":
        time = at("01-01 23:41")
        for index in range(150):
            step = rng.choice(steps)
            time += step
            rows.append((key, time))
            start, count = (
                (time, 0) if index == 0 or step > gap else expected.pop()[1::2]
            )
            expected.append((key, start, time, count + 1))

    activity_df = make_df(
        spark, "key STRING, time TIMESTAMP", *rng.sample(rows, len(rows))
    )
    intervals_df = aggregate_activity_intervals(
        activity_df, "key", "time", gap, F.count("*").alias("rows")
    )
    assert values(merge_intervals(intervals_df, "key", gap, F.sum("rows"))) == expected


@pytest.mark.parametrize("change_rate", [0, 0.01, 0.7])
def test_hot_key_version_history_is_contiguous_across_blocks(spark, change_rate):
    rng, rows, expected = random.Random(3), [], []
    for key, num_snapshots in {"a": 1, "hot": 600, "z": 30}.items():
        states = [None]
        while len(states) < num_snapshots:
            states.append(
                rng.choice([None, "x", "y"])
                if rng.random() < change_rate
                else states[-1]
            )
        rows += [(key, time, state) for time, state in enumerate(states)]
        version_starts = [
            next(run)
            for _, run in groupby(enumerate(states), lambda snapshot: snapshot[1])
        ]
        for version, ((start, state), (end, _)) in enumerate(
            pairwise([*version_starts, (None, None)]), 1
        ):
            expected.append((key, version, state, start, end, end is None))

    snapshots_df = make_df(
        spark, "key STRING, time INT, state STRING", *rng.sample(rows, len(rows))
    )
    assert (
        values(build_version_history(snapshots_df, "key", "time", ["state"]))
        == expected
    )


@pytest.mark.parametrize("hot_versions", [1, 60])
def test_as_of_join_matches_brute_force_search(spark, hot_versions):
    rng = random.Random(8)
    starts = {
        "hot": rng.sample(range(5, 90), hot_versions),
        "a": [40],
        None: [0],
        "z": [None, 10, 11],
    }
    versions = [
        (key, start, rng.choice([None, "x", "y"]), start)
        for key in starts
        for start in starts[key]
    ]
    keys = [None, "a", "unknown", "z", *["hot"] * 8]
    times = [None, *range(100), *[starts["hot"][0]] * 60]
    rows = [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(600)]

    def get_expected_row(row_id, key, time):
        candidates = [
            version
            for version in versions
            if None not in (key, time, version[1])
            and version[0] == key
            and version[1] <= time
        ]
        return (
            row_id,
            key,
            time,
            *max(candidates, key=lambda version: version[1], default=[None] * 4)[2:],
        )

    history_df = make_df(
        spark, "key STRING, valid_from INT, state STRING, since INT", *versions
    )
    joined_df = as_of_join(
        make_df(spark, "number INT, key STRING, time INT", *rows),
        history_df,
        "key",
        "time",
    )
    assert values(joined_df) == [get_expected_row(*row) for row in rows]


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    star_edges = [(599, node) for node in range(300, 500)]
    random_edges = [
        (rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        (1000, 1000),
        chain_edges[0][::-1],
    ]

    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(find_connected_components(make_df(spark, "one INT, other INT", *edges)))
        == expected
    )


def test_json_object_parsing_matches_strict_parser(spark):
    # Synthetic inputs: fuzz one valid object by randomly deleting, inserting or replacing characters.
    rng = random.Random(11)
    valid_json = '{"number": 7, "text": "a\\"b", "more": [1, {"number": null}]}'
    payloads = {
        valid_json,
        "{}",
        f" {valid_json}\n",
        valid_json * 2,
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        f"{valid_json}]",
        "null",
        "",
    }
    while len(payloads) < 1500:
        start = rng.randrange(len(valid_json))
        payloads.add(
            valid_json[:start]
            + rng.choice(["", *'{}[]",: 0.x'])
            + valid_json[start + rng.choice([0, 1, 3, 99]) :]
        )

    def get_expected_row(payload):
        try:
            parsed = json.loads(payload)
        except ValueError:
            parsed = None
        number = parsed.get("number") if isinstance(parsed, dict) else None
        return (
            payload,
            isinstance(parsed, dict),
            number if type(number) is int else None,
        )

    parsed_df = with_parsed_json(
        make_df(spark, "raw STRING", *((payload,) for payload in payloads)),
        "it",
        "raw",
        "number INT, text STRING",
    )
    assert values(parsed_df.selectExpr("raw", "it IS NOT NULL", "it.number")) == sorted(
        map(get_expected_row, payloads)
    )


@pytest.mark.parametrize(
    "tail", [",null]} junk", ',null],"pair":[{"number": 2}', ',null],"other":[0', "]}"]
)
def test_malformed_json_that_closes_parser_wrapper_is_rejected(spark, tail):
    # The malformed payload is synthetic.
    raw_df = make_df(
        spark,
        "raw STRING",
        ('{"number": 1}' + tail,),
        ('{"number": 3, "list": [[], "]"]}',),
    )
    parsed_df = with_parsed_json(raw_df, "it", "raw", "number INT")
    assert values(parsed_df.selectExpr("it IS NULL", "it.number")) == [
        (False, 3),
        (True, None),
    ]
