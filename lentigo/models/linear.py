"""Fit one logistic regression model per fold, sharing each pass over the data across all folds.

In each pass, every task sums the loss, gradient and Hessian of its rows, and Spark aggregates the partial sums.
Newton's method needs about ten passes where a quasi-Newton solver needs hundreds, because neighbouring image
cells are nearly collinear. The Hessian is quadratic in the number of features, so this module handles the 192
cell means, while ``lentigo.models.wide_linear`` handles stored vectors.

Training rows have ``inputs`` (packed float32), ``target``, ``weight`` and ``folds``, a bitmask in which bit k is
set if the row is in fold k's training set. A model is an array of weights followed by the bias.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lentigo.operators.arrow import sum_over_batches, to_numpy, unpack_rows

MODEL_FIELDS = (
    "weights_0 array<double>, weights_1 array<double>, bias_0 double, bias_1 double"
)
WEIGHT_DECAY = 0.0005
MAX_PASSES = 60
# A fit has converged when the predicted decrease in the objective from a full Newton step is below this.
_TOLERANCE = 1e-7
# Per-epoch exponential decay factor for the Hessian accumulated over earlier epochs.
_HESSIAN_DECAY = 0.8


@dataclass(frozen=True)
class Objective:
    """The L2-regularised mean cross-entropy of each fold's current model, with its gradient and Hessian."""

    value: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray


class FoldTerms(NamedTuple):
    """A batch's contribution to one fold's objective. Its Hessian is ``curvature_root.T @ curvature_root``."""

    weight: float
    loss: float
    gradient: np.ndarray
    curvature_root: np.ndarray


@dataclass(frozen=True)
class LinearFit:
    """Per-fold results: the model, whether its training set had both classes, and whether it converged."""

    models: np.ndarray
    has_both_classes: np.ndarray
    converged: np.ndarray
    n_passes: int


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert logit differences to probabilities, avoiding overflow."""
    return 1 / (1 + np.exp(np.minimum(-margins, 700)))


def compute_margins(inputs: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Return the logit difference for each row and model. Avoids BLAS, whose rounding depends on the batch."""
    return (
        np.einsum("ri,mi->rm", inputs.astype(np.float64, copy=False), models[:, :-1])
        + models[:, -1]
    )


def fit_to_convergence(
    train_df: DataFrame, n_inputs: int, n_folds: int, weight_decay: float = WEIGHT_DECAY
) -> LinearFit:
    """Minimise the weighted mean cross-entropy plus ``weight_decay / 2`` times the squared L2 norm of the weights."""
    models, has_both_classes = init_models(train_df, n_inputs, n_folds)
    steps = np.zeros_like(models)
    best_loss = np.full(n_folds, np.inf)
    converged = np.zeros(n_folds, bool)
    n_passes = 0
    while (
        n_passes < MAX_PASSES
        and (active_folds := np.flatnonzero(has_both_classes & ~converged)).size
    ):
        objective = _evaluate_objective(train_df, models, weight_decay)
        n_passes += 1
        for fold in active_folds:
            if objective.value[fold] > best_loss[fold]:
                steps[fold] /= 2
                models[fold] += steps[fold]
                continue
            best_loss[fold] = objective.value[fold]
            steps[fold] = np.linalg.solve(
                objective.curvature[fold], objective.gradient[fold]
            )
            models[fold] -= steps[fold]
            converged[fold] = steps[fold] @ objective.gradient[fold] / 2 < _TOLERANCE
    return LinearFit(models, has_both_classes, converged, n_passes)


class OnlineNewtonFit:
    """Train one model per fold with a single online Newton step per epoch, without retaining earlier epochs' data.

    The Hessian accumulates across epochs, so later steps are smaller and average out the sampling noise.
    """

    def __init__(self, n_inputs: int, n_folds: int):
        self._shape = (n_inputs, n_folds)
        self._curvature = 0
        self._history = []

    @property
    def history(self) -> np.ndarray:
        """The model parameters after each epoch, with shape (n_folds, n_epochs, n_inputs + 1)."""
        return np.stack(self._history, axis=1)

    def step(self, train_df: DataFrame) -> None:
        """Update the models with the next epoch's training data."""
        if self._history:
            models = self._history[-1]
        else:
            models, self._has_both_classes = init_models(train_df, *self._shape)
        objective = _evaluate_objective(train_df, models, WEIGHT_DECAY)
        self._curvature = _HESSIAN_DECAY * self._curvature + objective.curvature
        steps = np.linalg.solve(self._curvature, objective.gradient[..., None])[..., 0]
        self._history.append(models - steps * self._has_both_classes[:, None])


def to_model_fields(model: np.ndarray) -> tuple:
    """Convert a model to the ``MODEL_FIELDS`` schema used for deployed heads, with the benign logit fixed at 0."""
    return [0.0] * (len(model) - 1), model[:-1].tolist(), 0.0, float(model[-1])


def init_models(
    train_df: DataFrame, n_inputs: int, n_folds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return intercept-only models that predict each fold's positive rate, and a mask of folds with both classes."""
    class_totals = np.zeros((n_folds, 2))
    for fold_mask, target, weight in sorted(
        train_df.groupBy("folds", "target").sum("weight").collect()
    ):
        class_totals[:, target] += weight * (fold_mask >> np.arange(n_folds) & 1)
    models = np.zeros((n_folds, n_inputs + 1))
    models[:, -1] = np.log((class_totals[:, 1] + 0.5) / (class_totals[:, 0] + 0.5))
    return models, class_totals.all(axis=1)


def compute_fold_terms(
    batch: pa.RecordBatch, models: Mapping[int, np.ndarray]
) -> Iterator[FoldTerms]:
    """Yield the objective terms for each fold's model, computed on that fold's training rows in the batch."""
    inputs = np.column_stack(
        [unpack_rows(batch["inputs"], np.float32), np.ones(batch.num_rows)]
    )
    targets, weights, fold_masks = (
        to_numpy(batch[name]) for name in ("target", "weight", "folds")
    )
    for fold, model in models.items():
        train_idx = np.flatnonzero(fold_masks >> fold & 1)
        x = inputs[train_idx]
        y = targets[train_idx]
        w = weights[train_idx]
        margin = x @ model
        probability = sigmoid(margin)
        hessian_root = x * np.sqrt(w * probability * (1 - probability))[:, None]
        loss = w @ np.logaddexp(0, np.where(y == 1, -margin, margin))
        yield FoldTerms(w.sum(), loss, (w * (probability - y)) @ x, hessian_root)


def _evaluate_objective(
    train_df: DataFrame, models: np.ndarray, weight_decay: float
) -> Objective:
    """Compute every fold's objective, gradient and Hessian in a single pass over the data."""
    n_folds, n_params = models.shape
    projected = train_df.selectExpr("inputs", "target", "weight", "folds")
    sums = sum_over_batches(
        projected,
        lambda batch: _compute_batch_sums(batch, models),
        (n_folds, 2 + n_params + n_params**2),
    )
    weight, loss, gradient, hessian = np.split(sums, [1, 2, 2 + n_params], axis=1)
    weight = np.where(weight > 0, weight, 1)
    # The bias is not regularised; its tiny penalty only keeps the Hessian of an empty fold invertible.
    penalty = np.append(np.full(n_params - 1, weight_decay), 1e-12)
    return Objective(
        value=(loss / weight)[:, 0] + (penalty * models**2).sum(axis=1) / 2,
        gradient=gradient / weight + penalty * models,
        curvature=(hessian / weight).reshape(n_folds, n_params, n_params)
        + np.diag(penalty),
    )


def _compute_batch_sums(batch: pa.RecordBatch, models: np.ndarray) -> np.ndarray:
    """Return one row per fold, concatenating the batch's total weight, loss, gradient and flattened Hessian."""
    terms = compute_fold_terms(batch, dict(enumerate(models)))
    return np.array(
        [
            np.hstack([weight, loss, grad, (root.T @ root).ravel()])
            for weight, loss, grad, root in terms
        ]
    )
