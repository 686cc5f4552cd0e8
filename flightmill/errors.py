"""Custom exceptions raised by jobs."""


class CheckFailed(Exception):
    """Raised when a job fails a data validation check."""
