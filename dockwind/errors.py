"""Exceptions that abort a job before it publishes any output."""


class JobError(RuntimeError):
    """Base class for job errors."""


class MissingDayError(JobError):
    """The landing zone contains no files for the day being loaded."""


class MalformedFileError(JobError):
    """A strict load found a file that is not exactly one JSON object."""


class UnreadableValueError(JobError):
    """A strict load found a value that does not match its declared format."""


class VerificationError(JobError):
    """A newly written table failed validation before being published."""


class ShapeConflictError(JobError):
    """A strict load found a mix of objects, arrays or scalars in one field."""


class ConvergenceError(JobError):
    """A model did not converge within the maximum number of attempts."""


class ConcurrentWriteError(JobError):
    """Another job published to the same store while this one was running."""
