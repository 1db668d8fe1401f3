"""Fit the logistic classifiers of ``lentigo.models.linear`` on feature vectors of any dimension.

The Hessian is never materialized. Each pass sums the loss, the gradient, the Hessian diagonal and a few
Hessian-vector products, so task output is linear in the number of features. Across passes, subspace iteration moves
those products towards the top eigenvectors of the Hessian. They are used to precondition L-BFGS (Frangella, Tropp and
Udell, "Randomized Nystrom Preconditioning"), which compensates for unscaled features and a few dominant eigenvalues.
"""

from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lentigo.models.linear import (
    WEIGHT_DECAY,
    LinearFit,
    compute_fold_terms,
    init_models,
)
from lentigo.operators.arrow import sum_over_batches

N_DIRECTIONS = 32
MAX_PASSES = 500
# A fit has converged when the predicted decrease in the objective from its next step is below this value.
_TOLERANCE = 1e-12
_HISTORY_SIZE = 50


def fit_matrix_free(
    df: DataFrame, n_inputs: int, n_folds: int, decay: float = WEIGHT_DECAY
) -> LinearFit:
    """Minimise the weighted mean cross-entropy plus ``decay / 2`` times the squared weights, for all folds at once."""
    models, has_both_classes = init_models(df, n_inputs, n_folds)
    optimizers = [SubspaceSearch(model, decay) for model in models]
    train_df = df.select("inputs", "target", "weight", "folds")
    n_passes = 0
    while n_passes < MAX_PASSES:
        active_folds = [
            fold
            for fold in range(n_folds)
            if has_both_classes[fold] and not optimizers[fold].converged
        ]
        if not active_folds:
            break
        points = [
            (fold, optimizers[fold].model, optimizers[fold].directions)
            for fold in active_folds
        ]
        shape = len(active_folds), 3 + len(optimizers[0].directions), n_inputs + 1
        for fold, sums in zip(
            active_folds,
            sum_over_batches(train_df, partial(batch_sums, points), shape),
            strict=True,
        ):
            optimizers[fold].update(sums)
        n_passes += 1
    models, converged = zip(
        *((optimizer.model, optimizer.converged) for optimizer in optimizers),
        strict=True,
    )
    return LinearFit(np.array(models), has_both_classes, np.array(converged), n_passes)


def batch_sums(
    points: list[tuple[int, np.ndarray, np.ndarray]], batch: pa.RecordBatch
) -> np.ndarray:
    """Compute one batch's partial sums for each ``(fold, model, directions)`` in ``points``.

    Each fold's rows have the model's length: weight and loss, gradient, Hessian diagonal, Hessian-vector products.
    """
    folds, models, directions = zip(*points, strict=True)
    sums = []
    for basis, terms in zip(
        directions,
        compute_fold_terms(batch, dict(zip(folds, models, strict=True))),
        strict=True,
    ):
        totals = np.resize([terms.weight, terms.loss], len(terms.gradient))
        factor = terms.curvature_root
        sums.append(
            np.vstack(
                [
                    totals,
                    terms.gradient,
                    np.einsum("ri,ri->i", factor, factor),
                    basis @ factor.T @ factor,
                ]
            )
        )
    return np.array(sums)


class SubspaceSearch:
    """Preconditioned L-BFGS optimizer for one fold. The next pass evaluates its ``model`` and ``directions``."""

    def __init__(self, model: np.ndarray, decay: float):
        self.model, self.converged = model, False
        self.directions = _orthonormalise(
            np.random.default_rng(0).standard_normal((N_DIRECTIONS, len(model)))
        )
        self._decay = decay
        self._penalty = np.append(np.full(len(model) - 1, decay), 0)
        self._secants = deque(maxlen=_HISTORY_SIZE)
        self._value = np.inf
        self._gradient = np.zeros_like(model)
        self._step = np.zeros_like(model)

    def update(self, sums: np.ndarray) -> None:
        """Take the next step, or backtrack if the previous step increased the objective."""
        (_, loss, *_), gradient, diagonal, *products = sums / sums[0, 0]
        objective = loss + self._penalty @ self.model**2 / 2
        gradient = gradient + self._penalty * self.model
        if objective > self._value + _TOLERANCE:
            self._step = self._step / 4
            self.model = self.model - 3 * self._step
            return
        if self._step @ (grad_diff := gradient - self._gradient) > 0:
            self._secants.append((self._step, grad_diff))
        self._step = -self._solve(
            gradient, self._preconditioner(diagonal, np.array(products))
        )
        self._value, self._gradient, self.directions = (
            objective,
            gradient,
            _orthonormalise(np.array(products)),
        )
        self.model, self.converged = (
            self.model + self._step,
            -self._step @ gradient / 2 < _TOLERANCE,
        )

    def _preconditioner(
        self, diagonal: np.ndarray, products: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that applies the inverse of the low-rank-plus-diagonal Hessian approximation (Woodbury)."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.directions @ products.T)
        is_significant = eigenvalues > 1e-13 * max(eigenvalues[-1], self._decay)
        low_rank = (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).T @ products
        residual = (
            np.maximum(diagonal - (low_rank**2).sum(axis=0), 1e-10 * diagonal)
            + self._decay
        )
        capacitance = np.eye(len(low_rank)) + low_rank / residual @ low_rank.T
        return (
            lambda vector: (
                vector
                - np.linalg.solve(capacitance, low_rank @ (vector / residual))
                @ low_rank
            )
            / residual
        )

    def _solve(
        self, vector: np.ndarray, precondition: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply the inverse Hessian approximation to ``vector`` using the L-BFGS two-loop recursion."""
        alphas = []
        for step, grad_diff in reversed(self._secants):
            alphas.append(step @ vector / (step @ grad_diff))
            vector = vector - alphas[-1] * grad_diff
        vector = precondition(vector)
        if self._secants:
            step, grad_diff = self._secants[-1]
            vector *= step @ grad_diff / (grad_diff @ precondition(grad_diff))
        for step, grad_diff in self._secants:
            vector = (
                vector + (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
            )
        return vector


def _orthonormalise(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.qr(vectors.T).Q.T
