import pytest

from tests.samples import make_df, values
from usagelake.models.rules import INVOICE_CLEANING_RULES
from usagelake.operators.cleaning import clean
from usagelake.sources.inputs import read_input


@pytest.mark.parametrize(
    ("rule", "given", "expected"),
    [
        ({"type": "trim"}, [" a ", "\tb", None], [None, "\tb", "a"]),
        ({"type": "lower"}, ["ÉA"], ["éa"]),
        ({"type": "upper"}, ["éa"], ["ÉA"]),
        ({"type": "fillna"}, [None, "a"], ["", "a"]),
        ({"type": "fillna", "value": "none"}, [None, ""], ["", "none"]),
        ({"type": "dropna"}, [None, ""], [""]),
        ({"type": "deduplicate"}, [None, None, "a", "a"], [None, "a"]),
        (
            {"type": "cast", "target_type": "int"},
            [" 42 ", "4.2", "99999999999"],
            [None, None, 42],
        ),
        ({"type": "regex_replace", "pattern": "[0-9]"}, ["a1b2"], ["ab"]),
        (
            {"type": "regex_replace", "pattern": "(a)(b)", "replacement": "$2$1"},
            ["abab"],
            ["baba"],
        ),
    ],
)
def test_each_rule_produces_expected_values(spark, rule, given, expected):
    df = make_df(spark, "text STRING", *((text,) for text in given))
    rule_options = {} if rule["type"] == "deduplicate" else {"column": "text"}
    assert values(clean(df, [rule | rule_options])) == expected


def test_rules_are_applied_in_order(spark):
    df = make_df(spark, "text STRING", (" a",), ("a",))
    trim = {"type": "trim", "column": "text"}
    deduplicate = {"type": "deduplicate"}
    assert values(clean(df, [trim, deduplicate])) == ["a"]
    assert values(clean(df, [deduplicate, trim])) == ["a", "a"]


def test_ordered_deduplication_keeps_latest_row_intact(spark):
    df = make_df(
        spark,
        "key INT, version INT, note STRING",
        (1, 1, "old"),
        (1, 2, None),
        (1, None, "undated"),
    )
    assert values(
        clean(df, [{"type": "deduplicate", "subset": ["key"], "order_by": ["version"]}])
    ) == [(1, 2, None)]


@pytest.mark.parametrize(
    "rule",
    [
        {"type": "shout", "column": "text"},
        {"column": "text"},
        {"type": "trim"},
        {"type": "trim", "column": "text", "side": "left"},
        {"type": "fillna", "column": "number"},
    ],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(ValueError):
        clean(make_df(spark, "text STRING, number INT"), [rule])


def test_invoice_cleaning_is_idempotent(spark, awkward_inputs):
    cleaned_df = clean(
        read_input(spark, awkward_inputs, "raw_billing"), INVOICE_CLEANING_RULES
    )
    assert values(clean(cleaned_df, INVOICE_CLEANING_RULES)) == values(cleaned_df)
