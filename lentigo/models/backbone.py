"""Compute image embeddings for downstream models with a stored convolutional backbone."""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lentigo.imaging.preprocess import PNG_READER, ImageReader
from lentigo.imaging.views import IMAGE_SIZE, to_tensors
from lentigo.operators.arrow import append_columns, from_matrix

# Checked before the weights are collected and broadcast; this many take 200 MB.
MAX_WEIGHTS = 50_000_000
# Small enough for a mini-batch's tensors to stay in the CPU cache between layers.
_PIXELS_PER_BATCH = 4 * IMAGE_SIZE**2


class ConvLayer(NamedTuple):
    """A convolution followed by SiLU. ``weights`` has shape (out_channels, in_channels, height, width)."""

    weights: np.ndarray
    biases: np.ndarray
    stride: int
    padding: int

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass on a batch. Inputs and outputs use the NCHW layout.

        Each image is a separate matrix product, so floating-point rounding does not depend on the batch.
        """
        padded = inputs
        if pad := self.padding:
            padded = np.zeros(
                np.add(inputs.shape, (0, 0, 2 * pad, 2 * pad)), inputs.dtype
            )
            padded[..., pad:-pad, pad:-pad] = inputs
        windows = sliding_window_view(padded, self.weights.shape[2:], axis=(2, 3))
        patches = windows[:, :, :: self.stride, :: self.stride].transpose(
            0, 1, 4, 5, 2, 3
        )
        n, *_, height, width = patches.shape
        conv_output = self.weights.reshape(len(self.weights), -1) @ patches.reshape(
            n, -1, height * width
        )
        half_preactivation = (conv_output + self.biases[:, None]) * 0.5
        return (half_preactivation * (1 + np.tanh(half_preactivation))).reshape(
            n, -1, height, width
        )


def load_backbone(filters: DataFrame) -> list[ConvLayer]:
    """Load the backbone's layers from a table with one row per convolution filter."""
    (n_weights,) = filters.agg(F.sum(F.size("weights"))).first()
    if not 0 < (n_weights or 0) <= MAX_WEIGHTS:
        raise ValueError(
            f"a backbone must have from 1 to {MAX_WEIGHTS:,} weights, not {n_weights or 0:,}"
        )
    table = filters.toArrow().sort_by(
        [("layer", "ascending"), ("channel", "ascending")]
    )
    layers = []
    for _, group in groupby(table.to_pandas().itertuples(), key=lambda row: row.layer):
        rows = list(group)
        shape = (len(rows), -1, rows[0].kernel_size, rows[0].kernel_size)
        weights = np.array([row.weights for row in rows], np.float32).reshape(shape)
        layers.append(
            ConvLayer(
                weights,
                np.array([row.bias for row in rows], np.float32),
                rows[0].stride,
                rows[0].padding,
            )
        )
    return layers


def embed_images(
    images: DataFrame,
    layers: Sequence[ConvLayer],
    size: int = IMAGE_SIZE,
    reader: ImageReader = PNG_READER,
) -> DataFrame:
    """Replace ``content`` with ``readable`` and ``embedding``, the global average pool of the last layer.

    Images are resized to ``size`` x ``size`` and processed in mini-batches, without a shuffle. Only one
    mini-batch's tensors are in memory at a time, so a whole Arrow batch of files can be decoded together.
    """
    layers_bc = images.sparkSession.sparkContext.broadcast(layers)
    batch_size = max(1, _PIXELS_PER_BATCH // size**2)

    def embed_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        readable = np.zeros(len(batch), bool)
        embeddings = np.zeros((len(batch), len(layers_bc.value[-1].biases)))
        for stack in reader.stacks(batch["content"].to_pylist()):
            readable[stack.rows] = stack.shape.height > 0
            for start in range(0, len(stack.rows), batch_size):
                activations = to_tensors(stack.pixels[start : start + batch_size], size)
                for layer in layers_bc.value:
                    activations = layer.apply(activations)
                embeddings[stack.rows[start : start + batch_size]] = activations.mean(
                    axis=(2, 3), dtype=np.float64
                )
        return [pa.array(readable), from_matrix(embeddings, readable)]

    return append_columns(
        images, embed_batch, "readable boolean, embedding array<double>", ["content"]
    )
