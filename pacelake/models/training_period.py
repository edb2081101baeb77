"""The time-based train/test split shared by the models."""

from datetime import date

CUTOFF = date(2024, 1, 1)


class NoTrainingDataError(ValueError):
    """Raised when no usable activity starts before the cutoff."""
