"""Exceptions for errors that the user running a job can fix."""


class MatflowError(Exception):
    """Base class for matflow errors. The CLI prints these without a stack trace."""


class SettingsError(MatflowError, ValueError):
    """A required setting is missing or invalid."""


class MissingTableError(MatflowError):
    """An input table or a saved report does not exist."""


class SchemaError(MatflowError):
    """An input is missing required columns."""


class ConflictError(MatflowError):
    """A stored table or source has changed since the job started."""
