"""Build models in dependency order, then run data tests on the resulting tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from usagelake.concurrency import parallel_map
from usagelake.defaults import AS_OF, LOAD_CUTOFFS
from usagelake.functions.usage import sum_or_zero
from usagelake.models import dimensions, events, metrics, rules, users
from usagelake.operators.expectations import QualityError
from usagelake.operators.reports import create_report_df
from usagelake.plans.incremental import append_newer_events, merge_user_deliveries
from usagelake.sources.deliveries import LoadRun, build_load_runs
from usagelake.sources.inputs import read_input
from usagelake.tables import gold, silver
from usagelake.tables.lakehouse import Lakehouse
from usagelake.tables.spec import TableSpec
from usagelake.tables.table import Table

log = logging.getLogger(__name__)

# Per-row SQL expressions that are summed into each model's event, token and cost totals.
_USAGE_EXPRS_BY_MODEL = {
    "stg_events": ("1", "tokens_used", "cost_usd"),
    "daily_metrics_requests": ("total_requests", "total_tokens", "total_cost_usd"),
    "dim_users": ("lifetime_events", "lifetime_tokens", "lifetime_cost"),
}
_RUN_REPORT_SCHEMA = """load_run INT, node STRING, row_count BIGINT, status STRING, total_events BIGINT, total_tokens BIGINT,
    total_cost DECIMAL(28,6)"""


@dataclass(frozen=True)
class Model:
    """A table computed from sources and other models.

    Attributes:
        inputs: the names of the sources and models passed to ``compute``, in order.
        schema: the target schema, overriding the environment's default.
        store: the function that writes to the table. Defaults to overwrite; alternatives include ``load_incremental``
            and ``merge``. If ``None``, the model is a temporary view named ``<prefix><schema>_<name>``.
        alias: the model name, if it differs from the table name.
    """

    table: TableSpec
    compute: Callable[..., DataFrame]
    inputs: Sequence[str]
    schema: str | None = None
    store: Callable[[Table, DataFrame], int] | None = Table.overwrite
    alias: str | None = None

    @property
    def name(self) -> str:
        return self.alias or self.table.name


@dataclass(frozen=True)
class DataTest:
    """A query that returns failing rows. The test passes if the result is empty."""

    name: str
    compute: Callable[..., DataFrame]
    inputs: Sequence[str]


class NodeResult(NamedTuple):
    """The result of running a model or data test.

    ``status`` is success for a model, pass or fail for a test, or error or skipped for either.
    ``row_count`` is the number of rows written by a model or failing rows found by a test.
    """

    node: str
    kind: str
    layer: str | None
    row_count: int | None
    status: str


def resolve_model_schema(model: Model, default_schema: str) -> str:
    """Return the model's custom schema if set, otherwise the environment's default."""
    return (model.schema or "").strip() or default_schema


def build(
    lake: Lakehouse,
    sources: Mapping[str, DataFrame],
    models: Sequence[Model],
    tests: Sequence[DataTest] = (),
    default_schema: str = "silver",
    threads: int = 4,
) -> list[NodeResult]:
    """Build all models, running independent ones in parallel, then run all tests.

    Nodes downstream of a model that failed to build are skipped. A failed test does not stop the build.
    """
    models_by_name = {model.name: model for model in models}
    available_dfs = dict(sources)
    if unknown_inputs := {
        name for node in (*models, *tests) for name in node.inputs
    } - {*models_by_name, *sources}:
        raise ValueError(
            f"There is no source or model named {', '.join(sorted(unknown_inputs))}."
        )

    def run_node(
        node: Model | DataTest, action: Callable[[DataFrame], int | None]
    ) -> tuple[int | None, str | None]:
        if not all(name in available_dfs for name in node.inputs):
            return None, "skipped"
        try:
            return (
                action(node.compute(*(available_dfs[name] for name in node.inputs))),
                None,
            )
        except Exception:
            log.exception("Could not run %s", node.name)
            return None, "error"

    def publish_model(model: Model, df: DataFrame) -> int | None:
        schema = resolve_model_schema(model, default_schema)
        if model.store is None:
            df.createOrReplaceTempView(f"{lake.prefix}{schema}_{model.name}")
            available_dfs[model.name] = df
            return None
        table = lake.table(replace(model.table, schema=schema))
        rows_written = model.store(table, df)
        available_dfs[model.name] = table.read_unstamped()
        return rows_written

    def run_model(model: Model) -> NodeResult:
        row_count, status = run_node(model, partial(publish_model, model))
        return NodeResult(
            model.name, "model", model.table.layer, row_count, status or "success"
        )

    def run_test(test: DataTest) -> NodeResult:
        failure_count, status = run_node(test, lambda failures_df: failures_df.count())
        if failure_count:
            log.warning("Data test %s failed with %d rows", test.name, failure_count)
        return NodeResult(
            test.name,
            "test",
            None,
            failure_count,
            status or ("fail" if failure_count else "pass"),
        )

    sorter = TopologicalSorter(
        {model.name: models_by_name.keys() & set(model.inputs) for model in models}
    )
    sorter.prepare()
    outcomes = []
    while ready_names := sorter.get_ready():
        outcomes += parallel_map(
            lake.spark,
            run_model,
            (models_by_name[name] for name in ready_names),
            threads,
        )
        sorter.done(*ready_names)
    return outcomes + parallel_map(lake.spark, run_test, tests, threads)


def require_success(outcomes: Sequence[NodeResult]) -> None:
    """Raise ``QualityError`` on any error or failed test so that a scheduler detects the failure."""
    if failures := [
        f"{outcome.node} ({outcome.status})"
        for outcome in outcomes
        if outcome.status in ("error", "fail")
    ]:
        raise QualityError(f"The build did not succeed: {', '.join(failures)}")


def build_report(
    spark: SparkSession, outcomes: Sequence[NodeResult], fail: bool = False
) -> DataFrame:
    """Return one row per outcome. If ``fail`` is set, raise on any error or failed test instead."""
    if fail:
        require_success(outcomes)
    return create_report_df(
        spark,
        outcomes,
        "node STRING, kind STRING, layer STRING, row_count BIGINT, status STRING",
    )


USER_TESTS = (
    DataTest("test_unique_email", rules.shared_emails, ["stg_users"]),
    DataTest("test_not_null_user_id", rules.users_without_id, ["stg_users"]),
)


def define_usage_models(as_of: date, run: LoadRun | None = None) -> list[Model]:
    """Define the two staging models and their two marts. If ``run`` is given, staging is loaded incrementally."""
    stg_events = Model(
        silver.STAGED_EVENTS, events.staged, ["raw_events"], alias="stg_events"
    )
    stg_users = Model(silver.STAGED_USERS, users.staged, ["raw_users"])
    if run:
        stg_events = replace(
            stg_events, compute=run.so_far, store=partial(append_newer_events, run=run)
        )
        stg_users = replace(
            stg_users, compute=run.new, store=partial(merge_user_deliveries, run=run)
        )
    # Only incremental appends can introduce duplicate events.
    build_user_dimension = partial(
        dimensions.user_dimension, as_of=as_of, unique_events=run is None
    )
    return [
        stg_events,
        stg_users,
        Model(
            gold.DAILY_REQUESTS, metrics.daily_requests, ["stg_events"], schema="gold"
        ),
        Model(
            gold.DIM_USERS,
            build_user_dimension,
            ["stg_users", "stg_events"],
            schema="gold",
        ),
    ]


def build_models_and_test(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    as_of: date = AS_OF,
    incremental: bool = False,
    fail: bool = False,
) -> DataFrame:
    """Build the two staging tables and their two marts, run the data tests, and report each node's outcome.

    If ``incremental`` is set, events newer than the high-water mark are appended and users are upserted by id.
    """
    models = define_usage_models(as_of, LoadRun(1, None, None) if incremental else None)
    outcomes = build(
        lake or Lakehouse.scratch(spark),
        _read_usage_sources(spark, data_dir),
        models,
        USER_TESTS,
    )
    return build_report(spark, outcomes, fail)


def build_models_incremental(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
    as_of: date = AS_OF,
    fail: bool = False,
) -> DataFrame:
    """For each load run, load staging incrementally, rebuild the marts, run the tests and report table totals.

    A failed test does not block the next run. If a run has an error, its deliveries are retried in the next run.
    If ``fail`` is set, raise on any error or failed test in the last run.
    """
    lake, sources = lake or Lakehouse.scratch(spark), _read_usage_sources(
        spark, data_dir
    )
    report_rows, watermark = [], None
    for run in build_load_runs(cutoffs):
        models = define_usage_models(as_of, replace(run, start=watermark))
        outcomes = build(lake, sources, models, USER_TESTS)
        if all(outcome.status != "error" for outcome in outcomes):
            watermark = run.end
        tables = {model.name: lake.table(model.table) for model in models}
        report_rows += [
            (run.number, *row)
            for row in parallel_map(spark, partial(_summarize_node, tables), outcomes)
        ]
    if fail:
        require_success(outcomes)
    return create_report_df(spark, report_rows, _RUN_REPORT_SCHEMA)


def _read_usage_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_input(spark, data_dir, name) for name in ("raw_events", "raw_users")
    }


def _summarize_node(tables: Mapping[str, Table], outcome: NodeResult) -> tuple:
    """Return a node's name, row count, status and totals. For a successful model, these cover the whole table."""
    row_count, totals = outcome.row_count, []
    if outcome.status == "success":
        sum_exprs = (
            sum_or_zero(expr(measure))
            for measure in _USAGE_EXPRS_BY_MODEL.get(outcome.node, ())
        )
        row_count, *totals = (
            tables[outcome.node].read().agg(count("*"), *sum_exprs).first()
        )
    return outcome.node, row_count, outcome.status, *(totals or (None, None, None))
