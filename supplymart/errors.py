"""User-facing exceptions raised by jobs."""


class JobError(Exception):
    """Base class for job failures that the operator can fix."""


class MissingInput(JobError):
    """A required file, directory or table does not exist."""


class RejectedRows(JobError):
    """A strict-mode load found rows that are invalid for the target table."""


class ConstraintViolation(JobError):
    """A table violates one of its declared constraints."""


class ConcurrentChange(JobError):
    """Another job modified a table before this job could commit its change."""
