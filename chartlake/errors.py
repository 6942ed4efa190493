"""Exceptions that callers of the lake's jobs are expected to handle."""


class LakeError(Exception):
    """Base class for the library's exceptions."""


class InvalidBatchDateError(LakeError, ValueError):
    """Raised when a batch date is not a valid yyyy-MM-dd date."""


class DataQualityError(LakeError):
    """Raised when a load fails a data quality check."""


class SchemaConflictError(LakeError):
    """Raised when a field's type in a batch conflicts with the table schema."""


class DataIntegrityError(LakeError):
    """Raised when a layout-only rewrite drops, duplicates or modifies rows."""
