"""Exceptions for runs that fail because of their data rather than a bug in the job."""


class DataError(Exception):
    """Base class for data problems that block downstream processing."""


class SourceContractError(DataError):
    """A source is missing, lacks declared columns or has incompatible column types."""


class MissingTableError(DataError):
    """A required warehouse table has not been written yet."""


class StaleSourceError(DataError):
    """A source has stopped receiving rows."""


class FailedChecksError(DataError):
    """Data quality checks failed. ``checks`` lists their names."""

    def __init__(self, checks: list[str]):
        super().__init__(f"{len(checks)} checks failed: {', '.join(checks)}")
        self.checks = checks
