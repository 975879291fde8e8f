"""Exceptions that abort a job."""


class MissingInputError(FileNotFoundError):
    """A required snapshot or dated input file is missing."""


class LoadMismatchError(RuntimeError):
    """The number of rows loaded into a table does not reconcile with the number read."""


class DeliveryOrderError(ValueError):
    """New deliveries have sequence numbers at or below the high-water mark, so a refresh would skip them."""
