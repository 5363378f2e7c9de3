from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.samples import at, make_df
from usagelake.functions import dates, text, usage
from usagelake.functions.quoting import quote_sql_string


@pytest.fixture
def check(spark, configure):
    """Assert that a column function maps each key of ``cases`` to its value in a non-UTC session time zone."""
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})

    def assert_cases(column_fn, input_type, cases):
        df = make_df(spark, f"given {input_type}", *((value,) for value in cases))
        results = df.select(column_fn(col("given"))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_proper_name_capitalises_after_spaces_only(check):
    cases = {
        "  ANA  maría ": "Ana  María",
        "o'neil-SMITH": "O'neil-smith",
        "\tbo": "\tbo",
        " ": "",
        None: None,
    }
    check(text.proper_name, "string", cases)


def test_digits_only_keeps_ascii_digits(check):
    check(text.digits_only, "string", {"+1 (555) 01": "155501", "٣x": "", None: None})


def test_read_decimal(check):
    valid_cases = {
        "1.0000005": Decimal("1.000001"),
        "-1.0000005": Decimal("-1.000001"),
        "+.5": Decimal("0.5"),
    }
    invalid_cases = dict.fromkeys(
        ["", "$1", "1,000", "NaN", "1\n", "999999999999.9999995"]
    )
    check(text.read_decimal, "string", valid_cases | invalid_cases)


def test_read_date(check):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024", "2024-01-01 and more", "01/02/2024"]
    )
    check(text.read_date, "string", {"2024-02-29": date(2024, 2, 29)} | invalid_cases)


def test_read_instant(check):
    valid_cases = {
        "2024-03-01T10:00:00Z": at("03-01 10:00"),
        "2024-03-01 10:00:00.25": at("03-01 10:00:00.25"),
        "2024-03-01T10:00:00.123456789Z": at("03-01 10:00:00.123456"),
        "2024-03-01T01:00:00+05:30": at("02-29 19:30"),
        "2024-03-01T10:00:00-0300": at("03-01 13:00"),
        "2024-03-01T10:00+01": at("03-01 09:00"),
        "2024-03-01T10:00": at("03-01 10:00"),
    }
    invalid_cases = dict.fromkeys(
        ["2024", "10:00:00", "now", "2024-02-30T00:00:00Z", "2024-03-01T10:00:00 CET"]
    )
    check(text.read_instant, "string", valid_cases | invalid_cases)


def test_dates_and_hours_are_truncated_in_utc(check):
    day_end = at("02-29 23:59:59.999999")
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, UTC)
    check(
        dates.utc_date,
        "timestamp",
        {day_end: date(2024, 2, 29), pre_epoch: date(1969, 12, 31), None: None},
    )
    check(
        dates.utc_hour,
        "timestamp",
        {day_end: at("02-29 23:00"), pre_epoch: datetime(1969, 12, 31, 23, tzinfo=UTC)},
    )
    check(dates.hour_key, "timestamp", {day_end: 2024022923, pre_epoch: 1969123123})


def test_segment_and_tier_boundaries(check):
    segments = {
        -1: "active",
        7: "active",
        8: "recent",
        30: "recent",
        31: "dormant",
        90: "dormant",
        91: "inactive",
    }
    check(usage.activity_segment, "int", segments | {None: "inactive"})
    tiers = {
        9.99: "free",
        10: "pro",
        99.99: "pro",
        100: "business",
        999.99: "business",
        1000: "enterprise",
    }
    check(usage.spending_tier, "double", tiers | {None: "free"})


def test_exact_ratio_rounds_half_up(check):
    cases = {1: Decimal("0.000001"), 3: Decimal("0.000002"), 2_000_000: Decimal(1)}
    check(
        lambda numerator: usage.exact_ratio(numerator, lit(2_000_000)), "bigint", cases
    )


def test_quote_sql_string_round_trips(spark):
    original = "it's a \\ backslash\\' and \"more\""
    assert spark.sql(f"SELECT {quote_sql_string(original)}").first()[0] == original
