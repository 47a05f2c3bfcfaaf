"""The fitted claim risk model and its training specification."""

from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

from fleetodds.model.preparation import Cohort, Preparation


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression and its feature preprocessing.

    Attributes:
        preparation: Preprocessing that transforms cleaned features into model inputs.
        coefficients: One coefficient per input, in slot order.
        intercept: The log odds of a claim when every input is 0.
        c: The inverse regularization strength used in training.
        training_rows: The number of training rows.
    """

    preparation: Preparation
    coefficients: tuple[float, ...]
    intercept: float
    c: float
    training_rows: int

    @cached_property
    def weights(self) -> dict[str, float]:
        """The coefficients keyed by input name."""
        return dict(zip(self.preparation.input_names, self.coefficients, strict=True))


@dataclass(frozen=True)
class FitSpec:
    """Specification of a fit that minimizes ``c * sum(log loss) + sum(coefficient ** 2) / 2``.

    The intercept isn't penalized. Features in ``without`` are excluded, along with their missing
    indicators. Providing a ``similar`` model warm-starts the solver, which saves passes.
    """

    cohort: Cohort
    c: float
    without: tuple[str, ...] = ()
    similar: RiskModel | None = field(default=None, compare=False)

    @cached_property
    def preparation(self) -> Preparation:
        return self.cohort.preparation.without(self.without)

    def model(self, coefficients: Iterable[float], intercept: float) -> RiskModel:
        """Build a model from the solver's fitted coefficients and intercept."""
        return RiskModel(
            self.preparation, tuple(coefficients), intercept, self.c, self.cohort.rows
        )
