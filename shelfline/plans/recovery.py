"""A recovery drill that verifies a failed refresh can be resumed on a given storage system."""

from dataclasses import replace

from shelfline.errors import CheckFailedError, StageFailedError
from shelfline.plans.job import Job
from shelfline.plans.refresh import (
    KPI_PUBLISH,
    LEDGER_CLEAN,
    ORDERS_CLEAN,
    WAREHOUSE_LOAD,
    Refresh,
)
from shelfline.plans.warehouse import write_tables

_RESUMED_STAGES = (WAREHOUSE_LOAD, KPI_PUBLISH)


class InjectedFailure(Exception):
    """Raised by the recovery drill to simulate a crash."""


def run_recovery_drill(refresh: Refresh) -> None:
    """Run the first four stages with a failure injected into the warehouse load, then resume.

    The failed load leaves unvalidated, unpublished tables behind, as a crash would.
    """
    releases_before = _release_numbers(refresh)
    failing_load = replace(WAREHOUSE_LOAD, work=_write_and_fail)
    try:
        refresh.run(LEDGER_CLEAN, ORDERS_CLEAN, failing_load, KPI_PUBLISH)
    except StageFailedError as exc:
        if not isinstance(exc.__cause__, InjectedFailure):
            raise
    if _release_numbers(refresh) != releases_before:
        raise CheckFailedError("something was published although the load had stopped")
    refresh.run(*_RESUMED_STAGES)


def _write_and_fail(job: Job, refresh: Refresh) -> None:
    write_tables(
        job, refresh.inputs, refresh.result(LEDGER_CLEAN), refresh.result(ORDERS_CLEAN)
    )
    raise InjectedFailure("stopped on purpose by the recovery drill")


def _release_numbers(refresh: Refresh) -> list[int]:
    releases = (refresh.output(stage.name).latest() for stage in _RESUMED_STAGES)
    return [release.number if release else 0 for release in releases]
