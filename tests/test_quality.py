import pytest

from tests.samples import event, make_df, user, values, write_inputs
from usagelake import TableSpec
from usagelake.operators.expectations import (
    ValidationResult,
    QualityError,
    enforce,
    validate,
)
from usagelake.plans import quality, staging
from usagelake.sources.inputs import read_input
from usagelake.tables import silver

POSITIVE_RULE = {"type": "range", "column": "number", "min": 1}
UNIQUE_RULE = {"type": "unique", "column": "text"}


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "number INT, text STRING",
        (0, "a"),
        (1, "b"),
        (2, "b"),
        (3, None),
        (None, None),
    )


@pytest.mark.parametrize(
    ("expectation", "nulls", "unexpected"),
    [
        ({"type": "not_null", "column": "text"}, 2, 2),
        (UNIQUE_RULE, 2, 2),
        ({"type": "unique", "column": "number"}, 1, 0),
        (POSITIVE_RULE, 1, 1),
        ({"type": "range", "column": "number", "min": None, "max": 1}, 1, 2),
        ({"type": "range", "column": "number", "min": 0, "max": 3}, 1, 0),
        ({"type": "regex", "column": "text", "pattern": "^a"}, 2, 2),
        ({"type": "in_set", "column": "text", "values": ["b", None]}, 2, 1),
        ({"type": "in_set", "column": "text", "values": []}, 2, 3),
    ],
)
def test_validate_reports_counts_for_each_expectation_type(
    rows, expectation, nulls, unexpected
):
    report = values(validate(rows, [expectation]))
    assert report == [
        (
            expectation["type"],
            expectation["column"],
            5,
            nulls,
            unexpected,
            unexpected == 0,
        )
    ]


@pytest.mark.parametrize(
    "expectation",
    [
        {"type": "prime", "column": "number"},
        {"type": "unique"},
        {"type": "range", "column": "number"},
        {"type": "range", "column": "number", "minimum": 1},
    ],
)
def test_malformed_expectations_are_rejected(rows, expectation):
    for check in (validate, enforce):
        with pytest.raises(ValueError):
            check(rows, [expectation])


def test_warn_mode_keeps_all_rows_and_reports_every_failure(rows, caplog):
    accepted_df, result = enforce(rows, [POSITIVE_RULE, UNIQUE_RULE])
    assert accepted_df.count() == 5
    assert result == ValidationResult(
        5, 3, {"range(number, min=1)": 1, "unique(text)": 2}
    )
    assert "range(number, min=1)" in caplog.text and "unique(text)" in caplog.text


def test_drop_mode_removes_invalid_rows_but_keeps_nulls(rows):
    accepted_df, _ = enforce(rows, [POSITIVE_RULE, UNIQUE_RULE], "drop")
    assert values(accepted_df) == [(None, None), (3, None)]


def test_fail_mode_leaves_target_unchanged(lake, rows):
    target = lake.table(TableSpec("sandbox", "numbers"))
    quality.validate_and_publish(
        target, rows.filter("number = 3"), [POSITIVE_RULE], "fail"
    )
    with pytest.raises(QualityError) as exc_info:
        quality.validate_and_publish(target, rows, [POSITIVE_RULE], "fail")
    assert exc_info.value.findings.rows_failed == 1
    assert values(target.read()) == [(3, None)]


def test_refine_reports_counts_and_writes_single_file_with_lineage(lake, rows):
    target = lake.table(TableSpec("silver", "numbers"))
    cleaning_steps = [{"type": "dropna", "column": "number"}]
    result = staging.refine(
        rows.repartition(4), "bronze.numbers", target, cleaning_steps, [POSITIVE_RULE]
    )
    assert (result.rows_read, result.rows_written, result.findings.rows_failed) == (
        5,
        4,
        1,
    )
    assert (
        values(target.read().dropna(subset="_transform_timestamp"), "_source_table")
        == ["bronze.numbers"] * 4
    )
    assert len(target.read().inputFiles()) == 1


def test_every_event_is_either_staged_or_quarantined(spark, lake, awkward_inputs):
    quarantined_ids_df = quality.quarantine_events(spark, awkward_inputs, lake).select(
        "event_id"
    )
    staged_ids_df = lake.table(silver.STAGED_EVENTS).read().select("event_id")
    raw_ids_df = (
        read_input(spark, awkward_inputs, "raw_events").select("event_id").distinct()
    )
    assert values(staged_ids_df.union(quarantined_ids_df)) == values(raw_ids_df)


def test_data_tests_warn_by_default_and_raise_in_fail_mode(spark, tmp_path, caplog):
    data_dir = write_inputs(
        tmp_path, raw_users=[user("ann"), user("bob", email=" ANN@mail.example")]
    )
    assert values(quality.shared_emails(spark, data_dir)) == [("ann@mail.example", 2)]
    assert "unique email failed" in caplog.text
    with pytest.raises(QualityError):
        quality.shared_emails(spark, data_dir, fail=True)
    assert quality.users_without_id(spark, data_dir, fail=True).isEmpty()


def test_gold_checks_report_all_failures_in_fail_mode(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        raw_events=[event("1", tenant_id=None, model=None)],
        raw_users=[user("ann")],
    )
    with pytest.raises(
        QualityError, match=r"daily_metrics_tenant\.tenant_id.*model_performance\.model"
    ):
        quality.gold_quality_checks(spark, data_dir, fail=True)
