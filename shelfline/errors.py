"""Exceptions raised by the library for expected failures."""


class ShelflineError(Exception):
    """Base class that lets callers catch all expected failures."""


class MissingInputError(ShelflineError):
    """A table is missing, lacks a required column, or is empty when rows are required."""


class CheckFailedError(ShelflineError):
    """A data quality check failed, so nothing was published."""


class PublishConflictError(ShelflineError):
    """A concurrent writer modified the output before this writer could publish."""


class StageFailedError(ShelflineError):
    """A refresh stage failed; the original error is available as ``__cause__``."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage
