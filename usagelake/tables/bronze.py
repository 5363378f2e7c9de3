"""Bronze table definitions: raw data as delivered by the sources."""

from dataclasses import replace

from usagelake.sources.inputs import INPUT_SCHEMAS
from usagelake.tables.spec import TableSpec

RAW_EVENTS = TableSpec(
    "bronze",
    "raw_events",
    "Usage events as delivered",
    columns=INPUT_SCHEMAS["raw_events"]
    + ", event_date DATE COMMENT 'UTC date of event_timestamp'",
    partition_by="event_date",
    dated_by="event_timestamp",
)

RAW_USERS = TableSpec(
    "bronze",
    "raw_users",
    "Versions of user profiles as delivered",
    columns=INPUT_SCHEMAS["raw_users"],
    domain="users",
    pii=True,
)

RAW_BILLING = TableSpec(
    "bronze",
    "raw_billing",
    "Invoices as delivered",
    columns=INPUT_SCHEMAS["raw_billing"],
    partition_by="billing_period_start",
    stamp="_ingest_timestamp",
    domain="finance",
)

RAW_AUDIT_LOGS = TableSpec(
    "bronze",
    "raw_audit_logs",
    "Actions in the account console as delivered",
    columns=INPUT_SCHEMAS["raw_audit_logs"]
    + ", log_date DATE COMMENT 'UTC date of log_timestamp'",
    partition_by="log_date",
    dated_by="log_timestamp",
    domain="security",
)

RESELLER_BILLING = replace(
    RAW_BILLING,
    name="reseller_billing",
    comment="Invoices from CSV exports, typed",
    columns=RAW_BILLING.columns
    + ", bad_fields INT COMMENT 'Values that could not be read and became null'",
)

INVOICES = replace(
    RAW_BILLING,
    name="invoices",
    comment="Invoices of each newest billing period, appended load by load",
    columns=RAW_BILLING.columns
    + ", load_run INT COMMENT 'The load that stored the row'",
)

AUDIT_LOGS = replace(
    RAW_AUDIT_LOGS,
    name="audit_logs",
    comment="Actions in the account console, appended load by load",
    columns=RAW_AUDIT_LOGS.columns
    + ", load_run INT COMMENT 'The load that stored the row'",
)

USERS = TableSpec(
    "bronze",
    "users",
    "Users as the user API listed them",
    stamp="_ingest_timestamp",
    domain="users",
    pii=True,
)
USER_CHANGES = replace(
    USERS,
    name="user_changes",
    comment="Users of the user API, each fetch's updates only",
)
EVENTS = replace(
    RAW_EVENTS, name="events", comment="Usage events loaded from files", columns=None
)
EVENTS_BY_LOAD = TableSpec(
    "bronze", "events_by_load", "Usage events, each file once", partition_by="load_run"
)
LOADED_FILES = TableSpec(
    "bronze", "loaded_files", "The event files loaded so far", stamp="_ingest_timestamp"
)
API_CALL_LOGS = TableSpec(
    "bronze", "api_call_logs", "Gateway log lines under an inferred schema"
)
LANDED_FIELDS = TableSpec(
    "bronze", "landed_fields", "Every field of the gateway logs, with its type and use"
)
API_CALLS = TableSpec(
    "bronze",
    "api_calls",
    "Gateway calls with every field seen",
    stamp="_ingest_timestamp",
)
BILLING_EXPORTS = TableSpec(
    "bronze", "billing_exports", "Invoices from CSV exports, as text", domain="finance"
)
BILLING_EXTRACT = TableSpec(
    "bronze", "billing_extract", "Invoices from the billing database", domain="finance"
)

# Tables written by streaming queries.
STREAM_EVENTS = TableSpec(
    "bronze",
    "stream_events",
    "Parsed records of the message log",
    partition_by="record_date",
    dated_by="record_timestamp",
    stamp="_ingest_timestamp",
)
USABLE_EVENTS = replace(
    STREAM_EVENTS, name="usable_events", comment="Parsed records without faults"
)
FAULTY_RECORDS = replace(
    STREAM_EVENTS, name="faulty_records", comment="Unusable records and why"
)
STREAM_VALUES = TableSpec(
    "bronze",
    "stream_values",
    "The user-events topic as raw text",
    partition_by="record_date",
    dated_by="event_timestamp",
    stamp="_ingest_time",
)
LANDED_API_CALLS = TableSpec(
    "bronze",
    "landed_api_calls",
    "Gateway log lines as they land",
    partition_by="_ingest_date",
    dated_by="_ingest_time",
    stamp="_ingest_time",
)
