"""Exceptions that abort a retention job. None of them leaves source rows deleted."""


class RetentionError(Exception):
    """Base class for all retention errors."""


class PolicyError(RetentionError):
    """A policy has no destination or is incompatible with its table."""


class UnsafeKeyError(RetentionError):
    """Deleting by key would miss rows or delete rows that were never exported."""


class VerificationError(RetentionError):
    """The data read back after a write does not match the expected data."""


class ConflictError(RetentionError):
    """The rows, table or directory used by a job were modified concurrently."""
