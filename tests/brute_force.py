"""Naive reference implementations of the training steps. Least squares uses exact fractions."""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import pairwise
from statistics import fmean, pvariance

import numpy as np

from tickloom.schemas import BAR_VALUES, COEFFICIENTS


def is_complete(bar: dict | None) -> bool:
    return bar is not None and all(
        bar[name] is not None and math.isfinite(bar[name]) for name in BAR_VALUES
    )


def labelled_by_symbol(
    history: Sequence[dict], predicate: Callable[[dict], bool] = is_complete
) -> dict[str, list[dict]]:
    series = defaultdict(list)
    for bar in sorted(
        filter(predicate, history), key=lambda bar: (bar["ts"], bar["bar_id"])
    ):
        series[bar["symbol"]].append(bar)
    return {
        symbol: [
            a | {"target": b["close"], "target_ts": b["ts"]} for a, b in pairwise(bars)
        ]
        for symbol, bars in series.items()
    }


def split(labelled: Sequence[dict]) -> tuple[Sequence[dict], Sequence[dict]]:
    n_train = len(labelled) - math.ceil(len(labelled) / 5)
    return labelled[:n_train], labelled[n_train:]


def pooled_split(by_symbol: dict[str, list[dict]]) -> tuple[list[dict], list[dict]]:
    splits = [split(rows) for rows in by_symbol.values()]
    return [r for train, _ in splits for r in train], [
        r for _, test in splits for r in test
    ]


def least_squares(rows: Sequence[dict]) -> dict[str, float]:
    """Return the minimum-norm fit `G z`, where `G` is the Gram matrix and `G G z = X'y`."""
    data = np.array(
        [[Fraction(row[name]) for name in (*BAR_VALUES, "target")] for row in rows]
    )
    mean = data.sum(axis=0) / len(rows)
    scatter = data.T @ data - len(rows) * np.outer(mean, mean)
    gram = scatter[:5, :5]
    weights = gram @ _solve_linear_system(gram @ gram, scatter[:5, 5])
    return dict(zip(COEFFICIENTS, map(float, [mean[5] - weights @ mean[:5], *weights])))


def ridge(rows: Sequence[dict], penalty: float) -> dict[str, float]:
    features = np.array(
        [[row[name] for name in BAR_VALUES] for row in rows], dtype=float
    )
    targets = np.array([row["target"] for row in rows])
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    standardised = (features - features.mean(axis=0)) / scale
    augmented = np.vstack([standardised, math.sqrt(penalty * len(rows)) * np.eye(5)])
    weights = (
        np.linalg.lstsq(augmented, np.pad(targets - targets.mean(), (0, 5)))[0] / scale
    )
    return dict(
        zip(COEFFICIENTS, [targets.mean() - weights @ features.mean(axis=0), *weights])
    )


def predict(model: dict, bar: dict) -> float:
    return model["intercept"] + sum(
        model[f"w_{name}"] * bar[name] for name in BAR_VALUES
    )


def rmse(model: dict, rows: Sequence[dict]) -> float:
    return math.sqrt(fmean((predict(model, row) - row["target"]) ** 2 for row in rows))


def r_squared(model: dict, rows: Sequence[dict]) -> float | None:
    variance = pvariance([row["target"] for row in rows])
    return 1 - rmse(model, rows) ** 2 / variance if variance else None


def _solve_linear_system(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    system = np.column_stack([matrix, rhs])
    for i in range(len(system)):
        if system[i, i]:
            pivot = system[i] / system[i, i]
            system = system - np.outer(system[:, i], pivot)
            system[i] = pivot
    return system[:, -1]
