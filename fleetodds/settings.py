"""Configurable parameters for the scoring pipeline."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Configuration for time-based data splits, model tuning and drift detection.

    Attributes:
        validation_cutoff: Start date of the validation period; earlier policies are for tuning.
        test_cutoff: Start date of the held-out test period.
        c_grid: Inverse regularization strengths to evaluate in the grid search.
        standard_c: Inverse regularization strength for jobs that skip the grid search.
        max_iterations: Maximum number of passes over the data per fit.
        history_percents: Percentages of the tuning period used to fit the learning curve.
        drift_bins: Number of training quantile bins for the population stability index (PSI).
        drift_alert_level: PSI threshold at or above which a feature triggers an alert.
    """

    validation_cutoff: date = date(2021, 1, 1)
    test_cutoff: date = date(2022, 1, 1)
    c_grid: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
    standard_c: float = 0.01
    max_iterations: int = 1000
    history_percents: tuple[int, ...] = (20, 40, 60, 80, 100)
    drift_bins: int = 10
    drift_alert_level: float = 0.25

    def __post_init__(self) -> None:
        if self.validation_cutoff >= self.test_cutoff:
            raise ValueError("the validation cutoff must lie before the test cutoff")
        if not self.c_grid or min(*self.c_grid, self.standard_c) <= 0:
            raise ValueError(
                "at least one value of C is needed, and all must be positive"
            )
        if not self.history_percents or not all(
            0 < p <= 100 for p in self.history_percents
        ):
            raise ValueError("history percents must lie from 1 to 100")
        if self.drift_bins < 2:
            raise ValueError("drift needs at least two bins")


DEFAULTS = Settings()
