"""Exceptions for problems that the caller must fix before retrying."""


class ScreentallyError(Exception):
    """Base class for this library's exceptions."""


class ConfigurationError(ScreentallyError):
    """A setting or argument is missing or invalid."""


class SchemaError(ScreentallyError):
    """A table lacks the columns or types that a job requires."""


class DeliveryError(ScreentallyError):
    """Rows could not be delivered exactly once; the target is unchanged."""
