"""Exceptions caused by invalid data rather than programming errors."""


class DataError(ValueError):
    """Base class for data problems that prevent a job from continuing."""


class InputError(DataError):
    """Raised when an input fails column, date, key or label validation."""


class FitError(DataError):
    """Raised when a model can't be fitted or evaluated on the given rows."""


class PredictionError(DataError):
    """Raised when the scores don't contain exactly one valid probability per policy."""
