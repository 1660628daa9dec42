"""Steps shared by several jobs. All run in the background."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shelfline.model import MASTER_TABLES, Table
from shelfline.operators import checks
from shelfline.operators.combine import union_by_name
from shelfline.plans.job import QUARANTINE, Job
from shelfline.quality import reconciliation
from shelfline.quality.masters import audit_masters
from shelfline.sources.tables import Tables


def require_unique_keys(job: Job, tables: Tables, table_specs: Iterable[Table]) -> None:
    """Require each table's key to be unique, since duplicates would multiply rows in every join."""
    key_checks = (
        checks.expect_unique_key(table.name, tables[table], table.key)
        for table in table_specs
    )
    job.meanwhile(lambda: job.require(union_by_name(key_checks)))


def check_masters(job: Job, masters: Tables) -> None:
    """Validate the master tables' keys, attributes, value ranges and supplier foreign keys."""
    require_unique_keys(job, masters, MASTER_TABLES)
    job.meanwhile(lambda: job.advise(checks.expect_clean_audit(audit_masters(masters))))


def report_violations(
    job: Job, table_name: str, check_name: str, violations: DataFrame
) -> None:
    """Publish violating rows for review. In strict mode, any violation fails the job."""
    job.meanwhile(
        lambda: job.advise(
            checks.expect_no_rows(check_name, job.draft.write(table_name, violations))
        )
    )


def quarantine(job: Job, source_name: str, rejected_df: DataFrame) -> None:
    """Publish rejected rows with their reasons. In strict mode, any rejected row fails the job."""
    report_violations(job, QUARANTINE, f"{source_name}.rejected_rows", rejected_df)


def report_weekly_mismatches(job: Job, unreconciled: DataFrame) -> None:
    """Publish weekly order/ledger mismatches. In strict mode, any mismatch fails the job."""

    def reconcile() -> None:
        balances = job.scratch.keep(unreconciled)
        job.attach("weekly_differences", reconciliation.find_mismatches(balances))
        job.advise(reconciliation.build_balance_checks(balances))

    job.meanwhile(reconcile)
