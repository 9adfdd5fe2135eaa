"""Exceptions that fail a job before it publishes incorrect data."""


class DataCheckError(ValueError):
    """Raised when a table violates a constraint that downstream steps rely on."""


class MissingTableError(FileNotFoundError):
    """Raised when a required table is not found in the given directory."""
