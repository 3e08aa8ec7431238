"""Errors raised when strict jobs meet data they must not process."""


class DataQualityError(ValueError):
    """Input violates a rule that a strict job refuses to work around."""
