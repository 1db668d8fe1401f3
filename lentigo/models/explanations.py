"""Exact Shapley values for tree ensembles, using a baseline row in which every feature is missing.

Given a coalition of known features, with the rest missing, a leaf is reached if every condition on its path holds.
A feature is *required* if the path takes its non-default branch: it must be known and its value must be in range.
A feature is *conflicting* if it would follow the path when missing but its actual value does not. With ``a``
required and ``b`` conflicting features, the leaf is reached exactly when all ``a`` and none of the ``b`` are known.
The Shapley values of this game have a closed form.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lentigo.functions import sql
from lentigo.models.tree_scoring import Forest, TreeEnsemble
from lentigo.operators.arrow import append_columns, from_matrix
from lentigo.operators.vectors import Vectors

_EXPLANATION_SCHEMA = (
    "struct<baseline: double, margin: double, contributions: array<double>>"
)
_CONDITIONS_PER_CHUNK = 1 << 21
_ROWS_PER_BATCH = 2_000
# Node IDs are 32-bit integers, so every path tests fewer features than this.
_BLOCKED_INDEX = 32
# Entry [a, b] is the fraction of permutations in which a feature follows `a` given features and precedes `b` others.
# The last column is for leaves that no coalition can reach.
_SHAPLEY_WEIGHTS = np.array(
    [
        [1 / (math.comb(a + b, a) * (a + b + 1)) for b in range(_BLOCKED_INDEX)] + [0]
        for a in range(_BLOCKED_INDEX)
    ]
)


def explain(
    ensemble: TreeEnsemble, vectors: Vectors, features: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace the feature vector with one explanation struct column per ensemble member in ``features``.

    ``features`` must list every feature that each member's trees split on. Each struct holds the member's mean
    ``margin``, its ``baseline`` with all features missing, and the per-feature ``contributions``, which sum to
    the difference. Like scoring, this is a single pass with no shuffle.
    """
    schema = ", ".join(
        f"{sql.quoted(member)} {_EXPLANATION_SCHEMA}" for member in features
    )
    explain_fn = partial(_explain_batch, ensemble, vectors.names, features)
    return append_columns(vectors.rows, explain_fn, schema, ["values"], _ROWS_PER_BATCH)


def compute_shap_values(forest: Forest, values: np.ndarray) -> np.ndarray:
    """Return each feature's contribution to the summed margins of the forest's models, for each row of ``values``."""
    if not forest.features:
        return np.zeros(values.shape)
    leaf, feature, low, high, is_required = _extract_path_conditions(forest)
    leaves, leaf_starts, leaf = np.unique(leaf, return_index=True, return_inverse=True)
    leaf_values = forest.leaf[leaves, None]
    n_required = np.add.reduceat(is_required.astype(int), leaf_starts)
    # Precompute the contribution of each required and each conflicting feature, by leaf and conflict count. If a
    # required feature fails, the leaf's count is set to the ``blocked`` sentinel and it contributes nothing.
    path_position = np.arange(len(leaf)) - leaf_starts[leaf]
    blocked = int(path_position.max()) + 2
    counts = np.arange(blocked + 1)
    required_contribs = (
        leaf_values * _SHAPLEY_WEIGHTS[n_required - 1, counts] * (counts < blocked)
    )
    conflict_contribs = (
        -leaf_values * _SHAPLEY_WEIGHTS[n_required, counts - 1] * (counts < blocked)
    )
    # Many leaves share a condition, so deduplicate and evaluate each once. Shorter paths are padded with an extra
    # condition that never fails.
    bounds = np.hstack([low, high]).view(np.int64)
    _, unique_idx, condition = np.unique(
        np.column_stack([feature, is_required, bounds]), True, True, axis=0
    )
    paths = np.full((blocked - 1, len(leaves)), len(unique_idx))
    paths[path_position, leaf] = condition
    feature_order = np.argsort(feature, kind="stable")
    contrib_row = leaf + len(leaves) * is_required[:, 0]
    groups = [
        (contrib_row[idx], condition[idx])
        for idx in np.split(feature_order, np.cumsum(np.bincount(feature))[:-1])
    ]
    feature, low, high, is_required = (
        feature[unique_idx],
        low[unique_idx],
        high[unique_idx],
        is_required[unique_idx],
    )
    failure_weight = np.where(is_required, blocked, 1).astype(np.int16)

    def explain_chunk(rows: np.ndarray) -> np.ndarray:
        feature_values = np.ascontiguousarray(rows.T).take(feature, axis=0)
        fails = (
            (feature_values < low)
            | (feature_values >= high)
            | (np.isnan(feature_values) & is_required)
        )
        weights = np.pad(fails * failure_weight, [(0, 1), (0, 0)])
        contributes = fails != is_required
        n_conflicts = np.minimum(
            sum(weights.take(step, axis=0) for step in paths), blocked
        )
        lookup_idx = n_conflicts + np.arange(len(leaves))[:, None] * len(counts)
        contribs = np.empty((2 * len(leaves), len(rows)))
        sums = np.empty(rows.shape[::-1])
        conflict_contribs.take(lookup_idx, out=contribs[: len(leaves)], mode="clip")
        required_contribs.take(lookup_idx, out=contribs[len(leaves) :], mode="clip")
        for column, (contrib_rows, conditions) in enumerate(groups):
            (sums[column],) = np.add.reduceat(
                contribs.take(contrib_rows, axis=0)
                * contributes.take(conditions, axis=0),
                [0],
            )
        return sums.T

    n_chunks = min(len(values), 1 + len(values) * len(leaf) // _CONDITIONS_PER_CHUNK)
    return np.vstack([explain_chunk(rows) for rows in np.array_split(values, n_chunks)])


def _extract_path_conditions(forest: Forest) -> tuple[np.ndarray, ...]:
    """Return ``(leaf, feature, low, high, is_required)`` arrays with one entry per leaf and feature on its path.

    Entries are sorted by leaf. A NaN bound means that the range is unbounded on that side.
    """
    node_ids = np.arange(len(forest.left))
    parent = np.full(len(forest.left), -1)
    splits = node_ids[forest.left != node_ids]
    parent[forest.left[splits]] = parent[forest.left[splits] + 1] = splits
    leaf = current = node_ids[(forest.left == node_ids) & (parent >= 0)]
    steps = []
    while len(current):
        steps.append((leaf, parent[current], current != forest.left[parent[current]]))
        has_grandparent = parent[parent[current]] >= 0
        leaf = leaf[has_grandparent]
        current = parent[current][has_grandparent]

    leaf, node, goes_right = map(np.concatenate, zip(*steps, strict=True))
    feature, missing_goes_right = np.divmod(forest.slot[node], 2)
    pairs, condition = np.unique(
        leaf * len(forest.features) + feature, return_inverse=True
    )
    (low, high), is_required = np.full((2, len(pairs)), np.nan), np.zeros(
        len(pairs), bool
    )
    np.fmax.at(low, condition[goes_right], forest.threshold[node[goes_right]])
    np.fmin.at(high, condition[~goes_right], forest.threshold[node[~goes_right]])
    is_required[condition[goes_right != missing_goes_right]] = True
    return (
        *np.divmod(pairs, len(forest.features)),
        low[:, None],
        high[:, None],
        is_required[:, None],
    )


def _explain_batch(
    ensemble: TreeEnsemble,
    names: Sequence[str],
    features: Mapping[str, Sequence[str]],
    batch: pa.RecordBatch,
) -> list[pa.Array]:
    """Return one struct array of explanations per member, averaged over the member's models.

    The columns of each accumulator are the model count, baseline, margin and per-feature contributions.
    """
    totals = {
        member: np.zeros((len(batch), 3 + len(member_features)))
        for member, member_features in features.items()
    }
    for member, forest, rows, values in ensemble.forests_with_inputs(names, batch):
        baseline = forest.margins(np.full((1, values.shape[1]), np.nan)).sum()
        totals[member][rows, :2] += forest.n_models, baseline
        totals[member][rows, 2] += forest.margins(values).sum(axis=1)
        columns = [3 + features[member].index(name) for name in forest.features]
        totals[member][np.ix_(rows, columns)] += compute_shap_values(forest, values)
    means = (total[:, 1:] / total[:, :1] for total in totals.values())
    fields = ["baseline", "margin", "contributions"]
    return [
        pa.StructArray.from_arrays(
            [mean[:, 0], mean[:, 1], from_matrix(mean[:, 2:])], fields
        )
        for mean in means
    ]
