"""Soft clustering with a Gaussian mixture model.

Spark ML's implementation fails when a component collapses onto many identical points, which imputed data produces,
and it does not return densities. This implementation adds a small ridge term to each covariance matrix and is
initialised from the k-means clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.clustering.kmeans import fit_kmeans, nearest_centres
from holdfast.operators.matrices import (
    squared_norms,
    sum_over_points,
    to_list_array,
    to_matrix,
)
from holdfast.operators.sampling import SEED

RIDGE = 1e-6
# EM has converged when the mean log-likelihood improves by less than this.
TOLERANCE = 1e-4
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture model with a weight, a mean and a full covariance matrix per component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def fit(
        cls, points_df: DataFrame, num_components: int, seed: int = SEED
    ) -> "Mixture":
        """Fit to the `point` column of a checkpointed DataFrame. Components sort by descending total membership."""
        centres = fit_kmeans(points_df, [num_components], seed=seed)[
            num_components
        ].centres

        def compute_initial_moments(batch: np.ndarray) -> np.ndarray:
            return _moments(
                batch, np.eye(num_components)[nearest_centres(batch, centres)]
            )

        moments = sum_over_points(points_df, compute_initial_moments).reshape(
            num_components, centres.shape[1] + 1, -1
        )
        return cls._from_moments(moments)._iterate(points_df)

    def evaluate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's component membership probabilities and log density."""
        log_probs = np.empty((len(points), len(self.weights)))
        for index, cholesky_factor in enumerate(np.linalg.cholesky(self.covariances)):
            whitened = np.einsum(
                "ij,kj->ik", points - self.means[index], np.linalg.inv(cholesky_factor)
            )
            log_normaliser = (
                np.log(cholesky_factor.diagonal()).sum()
                + points.shape[1] * np.log(2 * np.pi) / 2
            )
            log_probs[:, index] = (
                np.log(self.weights[index])
                - log_normaliser
                - squared_norms(whitened) / 2
            )
        log_density = np.logaddexp.reduce(log_probs, axis=1)
        return np.exp(log_probs - log_density[:, None]), log_density

    def transform(self, points_df: DataFrame) -> DataFrame:
        """Add the `memberships`, `cluster_id` (most likely component) and `log_density` columns."""

        @F.arrow_udf("memberships array<double>, cluster_id int, log_density double")
        def evaluate_batch(points: pa.Array) -> pa.Array:
            memberships, log_density = self.evaluate(to_matrix(points))
            fields = [
                to_list_array(memberships),
                memberships.argmax(axis=1).astype(np.int32),
                log_density,
            ]
            return pa.StructArray.from_arrays(
                fields, ["memberships", "cluster_id", "log_density"]
            )

        return points_df.withColumn("_mixture", evaluate_batch("point")).select(
            *points_df.columns, "_mixture.*"
        )

    @classmethod
    def _from_moments(cls, moments: np.ndarray) -> "Mixture":
        totals = np.maximum(moments[:, 0, 0], np.finfo(float).tiny)
        normalised = moments / totals[:, None, None]
        means = normalised[:, 0, 1:]
        covariances = (
            normalised[:, 1:, 1:]
            - means[:, :, None] * means[:, None, :]
            + RIDGE * np.eye(means.shape[1])
        )
        return cls(totals / totals.sum(), means, covariances)

    def _statistic(self, points: np.ndarray) -> np.ndarray:
        memberships, log_density = self.evaluate(points)
        return np.append(_moments(points, memberships), log_density.sum())

    def _iterate(self, points_df: DataFrame) -> "Mixture":
        """Run expectation-maximisation (EM), with one pass over the data per iteration."""
        next_mixture, prev_log_likelihood = self, -np.inf
        num_components, num_features = self.means.shape
        for _ in range(MAX_ITERATIONS):
            mixture = next_mixture
            sums = sum_over_points(points_df, next_mixture._statistic)
            moments = sums[:-1].reshape(
                num_components, num_features + 1, num_features + 1
            )
            log_likelihood = sums[-1] / moments[:, 0, 0].sum()
            if log_likelihood - prev_log_likelihood < TOLERANCE:
                break
            next_mixture = Mixture._from_moments(moments)
            prev_log_likelihood = log_likelihood
        order = np.argsort(-moments[:, 0, 0], kind="stable")
        return Mixture(
            mixture.weights[order], mixture.means[order], mixture.covariances[order]
        )


def _moments(points: np.ndarray, memberships: np.ndarray) -> np.ndarray:
    """Return the sufficient statistics (weighted sums of 1, x and x x') as one matrix per component."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return np.stack([(augmented.T * weights) @ augmented for weights in memberships.T])
