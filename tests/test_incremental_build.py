"""Tests for the model build with incrementally loaded staging tables."""

from datetime import date
from decimal import Decimal
from unittest.mock import patch

from tests.samples import event, user, values, write_inputs
from tests.stopping import SimulatedCrash
from usagelake.plans import incremental, model_build
from usagelake.tables import silver

CUTOFFS = [date(2024, 2, 1)]


def test_marts_match_staging_and_rerun_is_idempotent(spark, lake, tmp_path):
    raw_events = [
        event("moved"),
        event("moved", "02-03", "02-04"),
        event("late", "01-02", "02-04"),
    ]
    data = write_inputs(
        tmp_path, raw_events=raw_events, raw_users=[user("ann"), user(None)]
    )
    report = model_build.build_models_incremental(spark, data, lake, CUTOFFS)
    last_run_rows = values(report.filter("load_run = 2").drop("load_run"))
    assert last_run_rows == [
        ("daily_metrics_requests", 2, "success", 2, 20, Decimal(1)),
        ("dim_users", 2, "success", 1, 20, Decimal(1)),
        ("stg_events", 2, "success", 2, 20, Decimal(1)),
        ("stg_users", 2, "success", None, None, None),
        ("test_not_null_user_id", 1, "fail", None, None, None),
        ("test_unique_email", 0, "pass", None, None, None),
    ]
    assert (
        values(
            model_build.build_models_incremental(spark, data, lake, cutoffs=()).drop(
                "load_run"
            )
        )
        == last_run_rows
    )


def test_users_from_failed_run_are_loaded_by_next_run(spark, lake, tmp_path):
    def fail_on_first_run(table, batch_df, run):
        if run.number == 1:
            raise SimulatedCrash
        return incremental.merge_user_deliveries(table, batch_df, run)

    data = write_inputs(
        tmp_path, raw_users=[user("ann"), user("bob", delivered="02-05")]
    )
    with patch.object(model_build, "merge_user_deliveries", fail_on_first_run):
        report = model_build.build_models_incremental(spark, data, lake, CUTOFFS)
    assert values(report.filter("node = 'dim_users'"), "load_run", "status") == [
        (1, "skipped"),
        (2, "success"),
    ]
    assert values(lake.table(silver.STAGED_USERS).read(), "user_id") == ["ann", "bob"]
