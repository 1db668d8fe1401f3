"""Score encoded images with ensembles of image models in a single map-only pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import Any, ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from lentigo.functions.sql import quoted
from lentigo.imaging.preprocess import render_batch
from lentigo.imaging.views import CELL_MEANS, IMAGE_SIZE, TENSOR, TensorView
from lentigo.models.linear import sigmoid, compute_margins
from lentigo.operators.arrow import append_columns
from lentigo.operators.frames import collect_bounded

# A linear model takes 1.5 KB, so this caps the ensemble shipped with each task at about 15 MB.
MAX_IMAGE_MODELS = 10_000
_MAX_CACHED_SESSIONS = 64


class ImageEnsemble(Protocol):
    """Models that share an input view and whose predicted probabilities are averaged."""

    models: Sequence
    view: TensorView

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return malignancy probabilities with shape (n_images, n_models)."""


@dataclass(frozen=True)
class LinearEnsemble:
    """Linear heads on an image's cell means. Each row of ``models`` holds the weights followed by the bias."""

    models: np.ndarray
    view: ClassVar[TensorView] = CELL_MEANS

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return malignancy probabilities with shape (n_images, n_models)."""
        return sigmoid(compute_margins(inputs, self.models))


@dataclass(frozen=True)
class TensorEnsemble:
    """An ensemble of user-supplied models, such as ``OnnxNetwork`` instances.

    Each model maps float32 tensors of shape (n, 3, 128, 128) to logits of shape (n, 2). It must be picklable
    and in inference mode, so that predictions do not depend on other images in the batch.
    """

    models: Sequence[Callable[[np.ndarray], np.ndarray]]
    view: ClassVar[TensorView] = TENSOR

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return malignancy probabilities with shape (n_images, n_models)."""
        tensors = inputs.reshape(-1, 3, IMAGE_SIZE, IMAGE_SIZE)
        logits = np.array(
            [model(tensors) for model in self.models], np.float64
        ).reshape(-1, len(inputs), 2)
        return sigmoid(logits[..., 1] - logits[..., 0]).T


@dataclass(frozen=True)
class OnnxNetwork:
    """A serialized ONNX model for use in a ``TensorEnsemble``. Requires ``onnxruntime`` on the executors."""

    serialized: bytes

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        session = _get_onnx_session(self.serialized)
        return session.run(None, {session.get_inputs()[0].name: tensors})[0]


@lru_cache(maxsize=_MAX_CACHED_SESSIONS)
def _get_onnx_session(serialized: bytes) -> Any:
    """Return a session cached per worker and model. It is single-threaded because Spark runs one task per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(serialized, options)


def load_linear_ensembles(
    models: DataFrame, member_col: Column, members: Sequence[str]
) -> dict[str, LinearEnsemble]:
    """Group stored image models into one ensemble per name in ``members``. An ensemble may be empty."""
    diff_expr = "CAST(malignant AS DOUBLE) - CAST(benign AS DOUBLE)"
    head_expr = f"zip_with(weights_0 || array(bias_0), weights_1 || array(bias_1), (benign, malignant) -> {diff_expr})"
    heads = models.select(
        member_col.alias("member"), expr(head_expr).alias("head")
    ).where(col("member").isin(list(members)))
    rows = sorted(collect_bounded(heads, MAX_IMAGE_MODELS, "image models"))
    n_params = CELL_MEANS.size + 1
    return {
        name: LinearEnsemble(
            np.array([row.head for row in rows if row.member == name]).reshape(
                -1, n_params
            )
        )
        for name in members
    }


def score_images(
    images: DataFrame, ensembles: Mapping[str, ImageEnsemble]
) -> DataFrame:
    """Replace ``content`` with ``readable`` and one mean probability column named after each ensemble.

    The score is null if the image is unreadable or the ensemble is empty. Each image is decoded once for
    all models, and its tensor stays local to the task.
    """
    views = list(
        {ensemble.view.name: ensemble.view for ensemble in ensembles.values()}.values()
    )

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        shapes, rendered = render_batch(batch, views)
        readable = shapes[:, 0] > 0
        inputs = {
            view.name: values[readable]
            for view, values in zip(views, rendered, strict=True)
        }
        columns = [pa.array(readable)]
        for ensemble in ensembles.values():
            means = np.full(batch.num_rows, np.nan)
            if (
                readable.any()
                and (
                    probabilities := ensemble.probabilities(inputs[ensemble.view.name])
                ).size
            ):
                means[readable] = probabilities.mean(axis=1)
            columns.append(pa.array(means, from_pandas=True))
        return columns

    schema = ", ".join(
        ["readable boolean", *(f"{quoted(name)} double" for name in ensembles)]
    )
    return append_columns(
        images, score_batch, schema, ["content"], min(view.max_rows for view in views)
    )
