"""The write-audit-publish lifecycle shared by all jobs that write output."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from shelfline.errors import CheckFailedError
from shelfline.operators.checks import CHECK_SCHEMA, describe_failures
from shelfline.session import ActionPool, literal_frame
from shelfline.sources.publishing import Output
from shelfline.sources.scratch import Scratch

CHECKS = "checks"
QUARANTINE = "quarantine"

log = logging.getLogger(__name__)


def csv_name(table_name: str) -> str:
    """Return the name under which a table is published as CSV."""
    return f"{table_name}_csv"


class Job:
    """Context manager that writes a draft and publishes it if the block and its checks succeed.

    A failed *required* check always fails the job. An *advisory* check covers known data quality
    issues: a failure is logged, and fails the job only in strict mode. All check results are
    written to the ``checks`` table in either case. A failed job's draft is left in place,
    unpublished, for debugging.

    Checks and attached tables are computed in the background while the block continues.
    """

    def __init__(self, output: Output, *, strict: bool = False, amend: bool = False):
        self.spark = output.spark
        self.strict = strict
        self.draft = output.draft(amend=amend)
        self.scratch = Scratch(self.spark)
        self._background = ActionPool(self.spark)
        self._outcomes: list[tuple] = []
        self._failures: list[str] = []

    def write_all(
        self, tables: Iterable[tuple[str, DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the written DataFrames by name."""
        names = []
        with ActionPool(self.spark) as pool:
            for name, df in tables:
                names.append(name)
                pool.start(self.draft.write, name, df)
            return dict(zip(names, pool.wait()))

    def meanwhile(self, step: Callable[..., object], *args: object) -> None:
        """Run a step in the background. The step may add its own checks and tables."""
        self._background.start(step, *args)

    def attach(self, name: str, df: DataFrame) -> None:
        """Write a table in the background. Use for tables that no later step reads."""
        self.meanwhile(self.draft.write, name, df)

    def attach_csv(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        decimal_places: Mapping[str, int] | None = None,
    ) -> None:
        """Like ``attach``, but write CSV. Each file is sorted by ``order`` without a shuffle."""
        output_df = df.sortWithinPartitions(*order) if order else df
        self.meanwhile(self.draft.write_csv, csv_name(name), output_df, decimal_places)

    def attach_parts(
        self,
        name: str,
        df: DataFrame,
        partition_expr: Column,
        replaced_partitions: Collection[str] = (),
    ) -> None:
        """Like ``attach``, but write some partitions of a table split by ``partition_expr``."""
        self.meanwhile(
            self.draft.write_parts, name, df, partition_expr, replaced_partitions
        )

    def require(self, *checks: DataFrame) -> None:
        """Add checks that must pass."""
        for check in checks:
            self.meanwhile(self._evaluate, check, True)

    def advise(self, *checks: DataFrame) -> None:
        """Add checks that must pass only in strict mode."""
        for check in checks:
            self.meanwhile(self._evaluate, check, False)

    def verify(self) -> None:
        """Wait for all background steps and raise if a check failed. Call before expensive work."""
        self._background.wait()
        if self._failures:
            self._write_outcomes()
            failures = "; ".join(sorted(self._failures))
            raise CheckFailedError(
                f"{failures}. The unpublished tables are in {self.draft.path}"
            )

    def _evaluate(self, check: DataFrame, required: bool) -> None:
        results = check.collect()
        self._outcomes.extend([(*result, required) for result in results])
        failures = describe_failures(results)
        if failures and (required or self.strict):
            self._failures.append(failures)
        elif failures:
            log.warning("%s: %s", self.draft.output.name, failures)

    def _write_outcomes(self) -> None:
        if self._outcomes:
            rows = sorted(self._outcomes, key=lambda result: result[0])
            schema = f"{CHECK_SCHEMA}, required boolean"
            self.draft.write(CHECKS, literal_frame(self.spark, rows, schema))

    def __enter__(self) -> Job:
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        with self.scratch, self._background:
            if exc_type is None:
                self.verify()
                self._write_outcomes()
                self.draft.publish()
                log.info("%s published %s", self.draft.output.name, self.draft.path)
