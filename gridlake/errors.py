"""Custom exceptions raised by the library."""


class DataQualityError(ValueError):
    """Raised in strict mode for invalid input that would otherwise be quarantined."""


class UnsupportedFormatError(RuntimeError):
    """Raised when the Spark session has no connector for the requested table format."""
