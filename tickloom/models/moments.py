"""Fit and evaluate linear next-close models from a single aggregation.

The means and covariances of a group of labelled bars are sufficient statistics for its
least-squares fit and for the squared error of any linear model on it. One pass with partial
aggregation therefore trains and evaluates a pooled model or millions of per-group models, without
shuffling a group's rows to a single task.

The four prices are highly correlated, so raw covariances would lose most of their precision. The
moments are computed on each price's difference from the close instead.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, try_divide

from tickloom.models import normal_equations
from tickloom.schemas import COEFFICIENT_FIELDS, COEFFICIENTS, schema

# Serialize the solver module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(normal_equations)

_TERMS = (
    "open - close",
    "high - close",
    "low - close",
    "close",
    "volume",
    "target - close",
)
_TERM_PAIRS = tuple(combinations_with_replacement(range(len(_TERMS)), 2))
# A model's residual on a bar is its intercept plus the terms weighted by these coefficients.
_RESIDUAL_COEFFICIENTS = (
    "w_open",
    "w_high",
    "w_low",
    "(w_open + w_high + w_low + w_close - 1)",
    "w_volume",
    "-1",
)
_CANCELLATION_TOLERANCE = 1e-14


def compute_moments(labelled_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate each group of labelled bars into one `moments` struct."""
    terms = [f"double({term}) AS _t{i}" for i, term in enumerate(_TERMS)]
    means = ", ".join(f"avg(_t{i})" for i in range(len(_TERMS)))
    covariances = ", ".join(
        f"var_pop(_t{i})" if i == j else f"covar_pop(_t{i}, _t{j})"
        for i, j in _TERM_PAIRS
    )
    moments = expr(f"""struct(
            count(*) AS n,
            array({means}) AS mean,
            array({covariances}) AS cov,
            IF(min(target) < max(target), var_pop(target), NULL) AS target_variance
        ) AS moments""")
    return labelled_df.selectExpr("*", *terms).groupBy(*keys).agg(moments)


def compute_subset_moments(split_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per group with its `train` and `test` moments; null for an empty subset."""
    subsets = [
        expr(f"any_value(IF(subset = '{name}', moments, NULL), true) AS {name}")
        for name in ("train", "test")
    ]
    return compute_moments(split_df, *keys, "subset").groupBy(*keys).agg(*subsets)


def accumulate_moments(
    df: DataFrame, moments_col: str, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Replace `moments_col` with cumulative moments ordered by `order_by`, including tied rows."""
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"OVER ({partition} ORDER BY {order_by})"
    # Shift the means by the first group's mean, so constant terms stay exactly constant.
    shifts = [f"({moments_col}.mean[{i}] - _origin[{i}])" for i in range(len(_TERMS))]
    second_moments = [
        f"({moments_col}.cov[{k}] + {shifts[i]} * {shifts[j]})"
        for k, (i, j) in enumerate(_TERM_PAIRS)
    ]

    def running_sums_sql(values: Sequence[str]) -> str:
        return f"array({', '.join(f'sum({moments_col}.n * {value}) {window}' for value in values)})"

    means = [f"_origin[{i}] + _shifts[{i}] / _n" for i in range(len(_TERMS))]
    covs = [
        f"(_squares[{k}] - _shifts[{i}] * _shifts[{j}] / _n) / _n"
        for k, (i, j) in enumerate(_TERM_PAIRS)
    ]
    pooled = f"struct(_n AS n, array({', '.join(means)}) AS mean, array({', '.join(covs)}) AS cov)"
    return (
        df.selectExpr("*", f"first({moments_col}.mean, true) {window} AS _origin")
        .selectExpr(
            "*",
            f"sum({moments_col}.n) {window} AS _n",
            f"{running_sums_sql(shifts)} AS _shifts",
            f"{running_sums_sql(second_moments)} AS _squares",
        )
        .withColumn(moments_col, expr(f"IF(_n > 0, {pooled}, NULL)"))
        .select(df.columns)
    )


def fit(df: DataFrame, moments_col: str, penalty: str | None = None) -> DataFrame:
    """Add the intercept and weights fitted from `moments_col`.

    Uses ordinary least squares, or ridge regression on standardised features if `penalty` is given
    as a SQL expression for a positive regularisation strength.
    """
    n_terms = len(_TERMS)

    @arrow_udf(schema(**COEFFICIENT_FIELDS))
    def solve_udf(
        means: pa.Array, covariances: pa.Array, penalties: pa.Array
    ) -> pa.Array:
        mean = np.asarray(means.flatten()).reshape(-1, n_terms)
        upper_triangle = np.asarray(covariances.flatten()).reshape(-1, len(_TERM_PAIRS))
        # Overflowed moments invalidate only their own model, not the rest of the batch.
        overflowed = ~np.isfinite(np.hstack([mean, upper_triangle])).all(
            axis=1, keepdims=True
        )
        mean = np.where(overflowed, 0, mean)
        upper_triangle = np.where(overflowed, 0, upper_triangle)
        cov = np.empty((len(mean), n_terms, n_terms))
        i, j = np.transpose(_TERM_PAIRS)
        cov[:, i, j] = cov[:, j, i] = upper_triangle
        if penalty is None:
            weights = normal_equations.solve_least_squares(mean, cov)
        else:
            weights = normal_equations.ridge(mean, cov, np.asarray(penalties))
        coefficients = np.column_stack(
            [normal_equations.compute_intercepts(mean, weights), weights]
        )
        return pa.StructArray.from_arrays(
            np.where(overflowed, np.nan, coefficients).T, COEFFICIENTS
        )

    solution = solve_udf(
        f"{moments_col}.mean", f"{moments_col}.cov", expr(f"double({penalty or 0})")
    )
    return df.withColumn("_solved", solution).select(*df.columns, "_solved.*")


def mean_squared_error(moments_col: str) -> Column:
    """Compute the MSE of each row's model on the bars summarised by `moments_col`."""
    products = [
        f"{1 if i == j else 2} * {_RESIDUAL_COEFFICIENTS[i]} * {_RESIDUAL_COEFFICIENTS[j]} * {moments_col}.cov[{k}]"
        for k, (i, j) in enumerate(_TERM_PAIRS)
    ]
    bias = " + ".join(
        f"{slope} * {moments_col}.mean[{i}]"
        for i, slope in enumerate(_RESIDUAL_COEFFICIENTS)
    )
    # In an exact fit the products cancel, leaving only rounding error of either sign.
    variance = f"""aggregate(
        array({", ".join(products)}),
        struct(0D AS total, 0D AS size),
        (sums, product) -> struct(sums.total + product AS total, sums.size + abs(product) AS size),
        sums -> IF(sums.total < {_CANCELLATION_TOLERANCE} * sums.size, 0D, sums.total)
    )"""
    return expr(f"{variance} + pow(intercept + {bias}, 2)")


def naive_squared_error(moments_col: str) -> Column:
    """Compute the MSE of the naive baseline, which predicts an unchanged close."""
    return expr(
        f"element_at({moments_col}.cov, -1) + pow(element_at({moments_col}.mean, -1), 2)"
    )


def r_squared(moments_col: str) -> Column:
    """Compute 1 - MSE / target variance. May be negative; null if the target is constant."""
    return 1 - try_divide(
        mean_squared_error(moments_col), f"{moments_col}.target_variance"
    )
