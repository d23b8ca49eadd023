"""NumPy reference implementations of the numerical methods, favouring clarity over speed."""

import numpy as np


def standardise(values: np.ndarray, like: np.ndarray) -> np.ndarray:
    """Return z-scores using the column means and sample standard deviations of ``like``."""
    return (values - like.mean(axis=0)) / like.std(axis=0, ddof=1)


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Append a column of ones to the feature matrix."""
    return np.column_stack([features, np.ones(len(features))])


def least_squares(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares and return the coefficients, intercept last."""
    return np.linalg.lstsq(with_intercept(features), target)[0]


def logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with Newton's method and return the coefficients, intercept last."""
    inputs = with_intercept(features)
    weights = np.zeros(features.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ weights))
        weights += np.linalg.solve(
            (inputs.T * p * (1 - p)) @ inputs, inputs.T @ (labels - p)
        )
    return weights


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC over all positive-negative (warm-cold) pairs, counting ties as half."""
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    return float(((positives > negatives) + (positives == negatives) / 2).mean())


def log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean negative log-likelihood of the labels."""
    return float(
        -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape ``(n_points, n_centroids)``."""
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def lloyd(points: np.ndarray, centroids: np.ndarray, max_iter: int = 20):
    """Run k-means and return the final centroids, last assignments and iteration count."""
    for iteration in range(1, max_iter + 1):
        labels = squared_distances(points, centroids).argmin(axis=1)
        updated = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else c
                for j, c in enumerate(centroids)
            ]
        )
        max_shift, centroids = (
            np.linalg.norm(updated - centroids, axis=1).max(),
            updated,
        )
        if max_shift <= 1e-4:
            break
    return centroids, labels, iteration


def best_within_ss(points: np.ndarray, k: int, n_init: int = 10) -> float:
    """Return the lowest within-cluster sum of squares over ``n_init`` random initialisations."""
    rng = np.random.default_rng(0)
    solutions = [
        lloyd(points, rng.choice(points, k, replace=False))[0] for _ in range(n_init)
    ]
    return min(
        squared_distances(points, centroids).min(axis=1).sum()
        for centroids in solutions
    )


def kernel_density(
    values: np.ndarray, grid: np.ndarray, bandwidth: float
) -> np.ndarray:
    """Evaluate the Gaussian kernel density estimate of ``values`` at each point of ``grid``."""
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
