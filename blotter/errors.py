"""Exceptions that abort a job before it publishes any output."""


class BlotterError(Exception):
    """Base class for all Blotter exceptions."""


class InputError(BlotterError):
    """Raised when an input is missing or does not have the declared columns."""


class InvalidQueryError(BlotterError, ValueError):
    """Raised when a query references a measure, column or grain that is not in the model."""


class IntegrityError(BlotterError):
    """Raised when a table violates a key, not-null or row-count constraint."""


class StoreError(BlotterError):
    """Raised when a store is missing a table or cannot accept a release."""
