"""Exceptions raised when a job fails a data check."""


class DataError(Exception):
    """The data violates an assumption that downstream steps depend on."""


class SchemaError(DataError):
    """A table is missing an expected column or has invalid column names."""


class DuplicateKeyError(DataError):
    """A key that must be unique appears in multiple rows."""


class LoadMismatchError(DataError):
    """A stored table's row count does not match the number of rows written to it."""
