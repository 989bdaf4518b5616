"""Solve the 5x5 normal equations from means and covariances, the final step of each linear fit.

The moments describe the terms open - close, high - close, low - close, close, volume and
target - close. Every function takes a batch of k fits: `mean` is (k, 6) and `cov` is (k, 6, 6).
"""

import numpy as np

# Row i expresses feature i (open, high, low, close, volume) in the first five terms.
_FEATURES_FROM_TERMS = np.array(
    [
        [1.0, 0.0, 0.0, 1.0, 0.0],
        [0.0, 1.0, 0.0, 1.0, 0.0],
        [0.0, 0.0, 1.0, 1.0, 0.0],
        [0.0, 0.0, 0.0, 1.0, 0.0],
        [0.0, 0.0, 0.0, 0.0, 1.0],
    ]
)
_WEIGHTS_FROM_SLOPES = np.linalg.inv(_FEATURES_FROM_TERMS).T
_CLOSE, _CHANGE = 3, 5
_NAIVE_WEIGHTS = np.eye(5)[_CLOSE]

# Relative thresholds below which a standard deviation or an eigenvalue is floating-point noise.
_NOISE_TOLERANCE = 1e-13
_COLLINEARITY_TOLERANCE = 1e-12


def solve_least_squares(mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """Return the OLS weights, using the minimum L2-norm solution if they are not unique."""
    std, magnitude = _std_and_magnitude(mean, cov)
    has_variance = std > _NOISE_TOLERANCE * magnitude
    inv_std = 1 / np.where(has_variance, std, 1)
    scale = inv_std * has_variance
    eigenvalues, eigenvectors = np.linalg.eigh(_scale_matrices(cov[:, :5, :5], scale))
    is_nonzero = (
        eigenvalues
        > np.maximum(
            _COLLINEARITY_TOLERANCE, _NOISE_TOLERANCE / 10 * (magnitude * scale).max(1)
        )[:, None]
    )

    projections = np.einsum("kij,ki->kj", eigenvectors, scale * cov[:, :5, _CHANGE])
    projections = projections * is_nonzero / np.where(is_nonzero, eigenvalues, 1)
    slopes = scale * np.einsum("kij,kj->ki", eigenvectors, projections)
    weights = slopes @ _WEIGHTS_FROM_SLOPES.T + _NAIVE_WEIGHTS

    null_space = _WEIGHTS_FROM_SLOPES @ (inv_std[:, :, None] * eigenvectors)
    null_space *= ~is_nonzero[:, None, :] / np.linalg.norm(
        null_space, axis=1, keepdims=True
    )
    return weights - np.einsum(
        "kij,kj->ki", null_space @ np.linalg.pinv(null_space), weights
    )


def ridge(mean: np.ndarray, cov: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Return ridge weights, penalised on standardised features. Constant features get weight 0."""
    transform = _FEATURES_FROM_TERMS
    feature_cov = transform @ cov[:, :5, :5] @ transform.T
    target_cov = (cov[:, :5, _CHANGE] + cov[:, :5, _CLOSE]) @ transform.T
    variance = np.einsum("kii->ki", feature_cov)
    std, magnitude = _std_and_magnitude(mean, cov)
    has_variance = variance > np.maximum(
        _NOISE_TOLERANCE * (std @ transform.T) ** 2, (_NOISE_TOLERANCE * magnitude) ** 2
    )
    scale = has_variance / np.sqrt(np.where(has_variance, variance, 1))
    regularised_cov = _scale_matrices(feature_cov, scale) + penalty[
        :, None, None
    ] * np.eye(5)
    return (
        scale
        * np.linalg.solve(regularised_cov, (scale * target_cov)[:, :, None])[:, :, 0]
    )


def compute_intercepts(mean: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the intercepts that make the mean residual zero."""
    slopes = (weights - _NAIVE_WEIGHTS) @ _FEATURES_FROM_TERMS
    return mean[:, _CHANGE] - np.einsum("ki,ki->k", slopes, mean[:, :5])


def _std_and_magnitude(
    mean: np.ndarray, cov: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's standard deviation and the magnitude of its underlying values."""
    std = np.sqrt(np.einsum("kii->ki", cov)[:, :5].clip(min=0))
    return std, np.hypot(mean[:, :5], std) @ _FEATURES_FROM_TERMS.T


def _scale_matrices(matrices: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return matrices * scale[:, :, None] * scale[:, None, :]
