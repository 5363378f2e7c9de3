"""A lease-based distributed lock that prevents concurrent runs of a job across sessions and machines."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from threading import Event, Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from usagelake import storage

log = logging.getLogger(__name__)

LEASE_DURATION = timedelta(minutes=20)

_RENEWALS_PER_LEASE = 4


class AlreadyRunning(Exception):
    """Another run holds the lock."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, lease: timedelta = LEASE_DURATION
) -> Iterator[Callable[[], None]]:
    """Hold the lock in ``folder`` for the duration of the ``with`` block, or raise ``AlreadyRunning``.

    Each run writes its own lease before checking for others, so two runs can never both miss each other. The lease is
    renewed in the background and released on exit, even on failure. If the run is killed, it expires after ``lease``.

    Yields a function that renews the lease immediately. It raises if the lease has expired, for example during a
    storage outage, because another run may have acquired the lock in the meantime.
    """
    lease_dir = storage.ScratchPath(spark, folder)
    stop_event = Event()

    def write_expiry() -> None:
        storage.ScratchPath(spark, lease_dir.location).write_text(
            (datetime.now(UTC) + lease).isoformat()
        )

    def renew_lease() -> None:
        if not _is_lease_active(spark, lease_dir.location):
            raise TimeoutError(
                f"The claim {lease_dir.location} has lapsed, so another run may hold the lock."
            )
        write_expiry()

    def run_heartbeat() -> None:
        while not stop_event.wait(lease.total_seconds() / _RENEWALS_PER_LEASE):
            try:
                renew_lease()
            except (OSError, Py4JJavaError):
                log.exception("Could not renew %s", lease_dir.location)

    heartbeat_thread = Thread(target=run_heartbeat, daemon=True)
    write_expiry()
    heartbeat_thread.start()
    try:
        for name in storage.list_names(spark, folder):
            if name != lease_dir.name and _is_lease_active(spark, f"{folder}/{name}"):
                raise AlreadyRunning(f"Another run holds {folder}/{name}.")
        yield renew_lease
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_dir.remove()


def _is_lease_active(spark: SparkSession, lease_dir: str) -> bool:
    """Return whether the lease exists and has not expired.

    A lease is a directory with one file per renewal, so it never disappears between renewals.
    """
    try:
        expiries = (
            storage.read_text(spark, f"{lease_dir}/{name}")
            for name in storage.list_names(spark, lease_dir)[-1:]
        )
        return any(
            datetime.fromisoformat(expiry) > datetime.now(UTC) for expiry in expiries
        )
    except Py4JJavaError:
        if storage.exists(spark, lease_dir):
            raise
        return False
