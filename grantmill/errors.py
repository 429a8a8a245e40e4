"""Exceptions raised by grantmill jobs."""


class GrantmillError(Exception):
    """Base class for all grantmill exceptions."""


class DataCheckError(GrantmillError):
    """Raised when a strict run finds conflicting keys, unmapped codes or unparseable values."""


class RowIntegrityError(GrantmillError):
    """Raised when a stage drops, duplicates or changes keys, regardless of strict mode."""


class MissingTableError(GrantmillError):
    """A table that the job needs has no finished write."""


class ExtractSchemaError(GrantmillError):
    """Raised when an extract is missing or lacks a required column."""


class TableSchemaError(GrantmillError):
    """Raised when a table's schema would lack columns required by downstream steps."""


class RunSettingsError(GrantmillError):
    """Raised when a named run is restarted with a different source or different settings."""
