"""Exceptions that callers are expected to handle."""


class InvalidKeyError(ValueError):
    """A strict load met a row whose ZIP or period cannot be read."""


class UnreadableTableError(FileNotFoundError):
    """A table is missing, was only partially written, or contains a corrupt file."""


class TableContentError(ValueError):
    """A table is readable, but is empty or has a column with only missing values."""


class StorageError(Exception):
    """The storage backend failed during a read. The file itself may still be valid."""
