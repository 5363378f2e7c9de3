"""Stage user profiles and derive their version history and linked accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, sha2, struct

from usagelake.functions.dates import utc_date
from usagelake.functions.text import (
    EMAIL_PATTERN,
    digits_only,
    normalize_email,
    proper_name,
)
from usagelake.operators.components import find_connected_components
from usagelake.operators.dedup import first_per_key, greatest_per_key
from usagelake.operators.history import build_version_history
from usagelake.operators.joins import skew_join
from usagelake.operators.numbering import with_row_number

PROFILE_COLUMNS = ("first_name", "last_name", "email", "phone", "age", "country")
STAGED_COLUMNS = (
    "user_id",
    *PROFILE_COLUMNS,
    "created_at",
    "updated_at",
    "_ingest_timestamp",
)


def change_time() -> Column:
    """Return a version's change timestamp. Falls back to ``created_at``, as first versions often lack an update time."""
    return coalesce("updated_at", "created_at")


def version_order() -> list[Column | str]:
    """Return the sort columns for a user's versions, most significant first. The raw values break ties."""
    return [
        change_time().alias("changed_at"),
        "_ingest_timestamp",
        *PROFILE_COLUMNS,
        "created_at",
        "updated_at",
    ]


def normalise_users(raw: DataFrame) -> DataFrame:
    """Normalise names, email and country, strip non-digits from the phone number, and cast age to an integer."""
    return raw.withColumns(
        {
            **{
                name: proper_name(name)
                for name in ("first_name", "last_name", "country")
            },
            "email": normalize_email("email"),
            "phone": digits_only("phone"),
            "age": col("age").try_cast("int"),
        }
    )


def staged(raw: DataFrame, with_rank: bool = False) -> DataFrame:
    """Return the latest version of each user, normalised. Null ids are treated as one user.

    ``with_rank`` keeps the raw sort values in ``_version``, so that the row can later be compared with versions
    from other loads.
    """
    latest = greatest_per_key(raw, ["user_id"], version_order())
    if with_rank:
        latest = latest.withColumn("_version", struct(*version_order()))
    return normalise_users(latest).select(
        *STAGED_COLUMNS, *(["_version"] if with_rank else [])
    )


def with_fallback_version(staged_users: DataFrame) -> DataFrame:
    """Backfill ``_version`` for users that were staged without it.

    The raw values are no longer available, so the normalised ones are used. This only affects comparisons with
    versions from the same load, which were already resolved during staging.
    """
    return staged_users.withColumn(
        "_version", struct(*version_order()).withField("age", col("age").cast("string"))
    )


def with_user_key(users: DataFrame) -> DataFrame:
    """Add the surrogate key ``user_key``, numbered in ``user_id`` order. Expects one row per user."""
    return with_row_number(users, ["user_id"], "user_key")


def deduplicate_by_email(staged_users: DataFrame) -> DataFrame:
    """Assign user keys, drop users with a null id or email, and keep the lowest ``user_id`` for each email."""
    valid_users = with_user_key(staged_users).dropna(subset=["user_id", "email"])
    return first_per_key(valid_users, ["email"], ["user_id"]).select(
        "user_id",
        "user_key",
        "first_name",
        "last_name",
        "email",
        sha2("email", 256).alias("email_hash"),
        "phone",
        "age",
        "country",
        utc_date("created_at").alias("signup_date"),
        "_ingest_timestamp",
    )


def build_profile_history(raw: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each profile, ignoring changes that disappear after normalisation."""
    changes = raw.withColumn("changed_at", change_time()).dropna(
        subset=["user_id", "changed_at"]
    )
    snapshots = greatest_per_key(changes, ["user_id", "changed_at"], version_order())
    return build_version_history(
        normalise_users(snapshots), "user_id", "changed_at", PROFILE_COLUMNS
    )


def group_linked_accounts(raw: DataFrame) -> DataFrame:
    """Assign each user to a group of accounts transitively linked by valid emails shared in any profile version.

    Users are linked only to the lowest user id for each email, so a widely shared email produces one edge per user
    rather than one per pair.
    """
    users_with_id = raw.dropna(subset=["user_id"])
    emails = users_with_id.select("user_id", normalize_email("email").alias("email"))
    emails = emails.filter(col("email").rlike(EMAIL_PATTERN))
    id_bounds = emails.groupBy("email").agg(
        F.min("user_id").alias("least"), F.max("user_id").alias("greatest")
    )
    edges = skew_join(
        emails, id_bounds.filter("least < greatest"), ["email"], "inner"
    ).select("user_id", "least")

    roots = find_connected_components(edges).select(
        col("node").alias("user_id"), col("root").alias("group_id")
    )
    sizes = roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    all_users = (
        users_with_id.select("user_id").distinct().join(roots, "user_id", "left")
    )
    grouped = all_users.withColumn("group_id", coalesce("group_id", "user_id"))
    return (
        skew_join(grouped, sizes, ["group_id"])
        .fillna({"group_size": 1})
        .select("user_id", *sizes.columns)
    )
