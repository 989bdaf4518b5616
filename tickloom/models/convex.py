"""Linear models with logistic or Huber loss, fitted in a small number of aggregations.

MLlib's Huber regression estimates its own threshold, whereas ours is a fixed number of basis
points. Both losses use Newton's method: each iteration is one pass that sums the loss, gradient
and Hessian, and it needs far fewer passes over the data than a gradient method.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

_MIN_DAMPING = 1e-7
_DAMPING_FACTOR = 100


@dataclass(frozen=True)
class Loss:
    """A convex loss, defined by SQL expressions over the `score` and `label` columns.

    `slope` and `curvature` are its first and second derivatives with respect to the score.
    `safe_curvature` comes from a quadratic upper bound, so a step using it never increases the loss.
    """

    value: str
    slope: str
    curvature: str
    safe_curvature: str


LOGISTIC_LOSS = Loss(
    value="greatest(score, 0) - label * score + log1p(exp(-abs(score)))",
    slope="1 / (1 + exp(-score)) - label",
    curvature="1 / (2 + exp(-score) + exp(score))",
    safe_curvature="1 / greatest(4, 2 * abs(score))",
)


def huber_loss(threshold: float) -> Loss:
    """Build a Huber loss: half the squared error up to `threshold`, and linear beyond it."""
    error = "abs(score - label)"
    delta = f"{threshold!r}D"
    return Loss(
        value=f"least({error}, {delta}) * ({error} - least({error}, {delta}) / 2)",
        slope=f"greatest(-{delta}, least(score - label, {delta}))",
        curvature=f"IF({error} <= {delta}, 1D, 0D)",
        safe_curvature=f"{delta} / greatest({error}, {delta})",
    )


@dataclass(frozen=True)
class FitResult:
    """The result of `minimise`. The first coefficient is the intercept."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    converged: bool
    n_passes: int

    def score(self) -> Column:
        return _linear_score(self.features, self.coefficients)

    def columns(self) -> list[Column]:
        """Return the coefficients as literal columns named `intercept` and `w_<feature>`."""
        names = ["intercept", *[f"w_{name}" for name in self.features]]
        return [lit(value).alias(name) for name, value in zip(names, self.coefficients)]


@dataclass(frozen=True)
class _LossEvaluation:
    """The mean loss and its derivatives at the given coefficients."""

    coefficients: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    safe_curvature: np.ndarray

    def step(self, damping: float) -> np.ndarray:
        """Compute a damped step: pure Newton at a `damping` of 0, the upper-bound step at 1."""
        hessian = (1 - damping) * self.curvature + damping * self.safe_curvature
        scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        scaled_hessian = hessian / np.outer(scale, scale)
        return (
            -np.linalg.lstsq(scaled_hessian, self.gradient / scale, rcond=1e-13)[0]
            / scale
        )


def minimise(
    df: DataFrame,
    features: Sequence[str],
    loss: Loss,
    tolerance: float = 1e-12,
    max_passes: int = 60,
) -> FitResult | None:
    """Minimise the mean `loss` of a linear score against `label`. Return None if `df` is empty.

    `df` is scanned once per pass, so an expensive plan should be materialized first. The fit has
    converged when the predicted improvement, relative to the loss, is within `tolerance`.
    """
    best = _evaluate_loss(df, features, loss, np.zeros(len(features) + 1))
    if best is None:
        return None
    damping = _MIN_DAMPING
    for n_passes in range(1, max_passes):
        newton_step = best.step(_MIN_DAMPING)
        if -best.gradient @ newton_step <= tolerance * max(best.loss, 1):
            optimum = best.coefficients + newton_step
            return FitResult(tuple(features), tuple(optimum.tolist()), True, n_passes)
        trial = _evaluate_loss(
            df, features, loss, best.coefficients + best.step(damping)
        )
        # Near the optimum, a real improvement can be smaller than the rounding error of a long sum.
        if trial.loss < best.loss * (1 + tolerance):
            best = trial
            damping = max(damping / _DAMPING_FACTOR, _MIN_DAMPING)
        else:
            damping = min(damping * _DAMPING_FACTOR, 1)
    return FitResult(
        tuple(features), tuple(best.coefficients.tolist()), False, max_passes
    )


def _linear_score(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    terms = zip(coefficients, ["1", *features])
    return expr(
        " + ".join(f"double('{float(weight)!r}') * {name}" for weight, name in terms)
    )


def _evaluate_loss(
    df: DataFrame, features: Sequence[str], loss: Loss, coefficients: np.ndarray
) -> _LossEvaluation | None:
    inputs = ["1", *features]
    cross_products = [" * ".join(sorted(pair)) for pair in product(inputs, repeat=2)]

    def weighted_sums_sql(weight: str, terms: Sequence[str]) -> str:
        return f"array({', '.join(f'sum({weight} * {term})' for term in terms)})"

    n, total_loss, gradient, *flat_hessians = (
        df.withColumn("score", _linear_score(features, coefficients))
        .selectExpr(
            *features, *[f"{sql} AS _{name}" for name, sql in vars(loss).items()]
        )
        .selectExpr(
            "count(*)",
            "sum(_value)",
            weighted_sums_sql("_slope", inputs),
            weighted_sums_sql("_curvature", cross_products),
            weighted_sums_sql("_safe_curvature", cross_products),
        )
        .first()
    )
    if not n:
        return None
    hessians = [np.reshape(flat, (len(inputs), -1)) / n for flat in flat_hessians]
    return _LossEvaluation(
        coefficients, total_loss / n, np.array(gradient) / n, *hessians
    )
