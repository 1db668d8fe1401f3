"""Decode and preprocess the ``content`` column of an image table.

All transformations are map-only: image bytes are never shuffled and each image is processed independently.
A corrupt file sets ``readable`` to false for its row instead of failing the job.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lentigo.imaging import png
from lentigo.imaging.views import TENSOR, CutoutMasks, TensorView
from lentigo.operators.arrow import append_columns, from_matrix, pack_rows

# Maps a decoded stack to any number of (batch row indices, images, cutout masks) tuples.
Augmenter = Callable[
    [png.ImageStack, pa.RecordBatch],
    Iterable[tuple[np.ndarray, np.ndarray, CutoutMasks | None]],
]

_UNREADABLE_SHAPE = png.ImageShape(-1, -1, -1)
_SHAPE_FIELDS = "readable boolean, height int, width int, source_channels int"


@dataclass(frozen=True)
class ImageReader:
    """Decodes image files into pixel arrays. Both optional callables must be picklable.

    ``decoder`` overrides the built-in PNG decoder. It returns RGB values from 0 to 255 in HWC layout, or
    None if the file is unreadable. ``transform`` is applied to pixels in that format before resizing.
    """

    decoder: Callable[[bytes], np.ndarray | None] | None = None
    transform: Callable[[np.ndarray], np.ndarray] | None = None

    def stacks(self, contents: Sequence[bytes | None]) -> Iterator[png.ImageStack]:
        """Decode a batch into image stacks, skipping unreadable files."""
        stacks = (
            png.decode(contents) if self.decoder is None else self._decoded(contents)
        )
        return stacks if self.transform is None else self._transformed(stacks)

    def _decoded(self, contents: Sequence[bytes | None]) -> Iterator[png.ImageStack]:
        for row, content in enumerate(contents):
            if content and (pixels := self.decoder(content)) is not None:
                yield _single_image_stack(row, png.ImageShape(*pixels.shape), pixels)

    def _transformed(
        self, stacks: Iterable[png.ImageStack]
    ) -> Iterator[png.ImageStack]:
        for stack in stacks:
            for row, image in zip(stack.rows, stack.pixels, strict=True):
                yield _single_image_stack(
                    row, stack.shape, self.transform(image.transpose(1, 2, 0))
                )


PNG_READER = ImageReader()


def probe_images(images_df: DataFrame) -> DataFrame:
    """Validate each file and add ``readable``, plus ``height``, ``width``, ``source_channels`` (-1 if unreadable)."""

    def probe_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        inflated = map(png.inflate, batch["content"].to_pylist())
        return _shape_columns(
            np.array(
                [image[0] if image else _UNREADABLE_SHAPE for image in inflated],
                np.int32,
            )
        )

    return append_columns(images_df, probe_batch, _SHAPE_FIELDS)


def decode_images(images_df: DataFrame) -> DataFrame:
    """Add the ``probe_images`` columns and replace ``content`` with RGB ``pixels`` (HWC layout) and ``pixel_sum``."""

    def decode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        shapes = _init_shapes(batch)
        pixels = [None] * batch.num_rows
        sums = np.zeros(batch.num_rows, np.int64)
        for stack in png.decode(batch["content"].to_pylist()):
            shapes[stack.rows] = stack.shape
            sums[stack.rows] = stack.pixels.sum(axis=(1, 2, 3))
            for row, image in zip(
                stack.rows, stack.pixels.transpose(0, 2, 3, 1), strict=True
            ):
                pixels[row] = image.tobytes()
        return [
            *_shape_columns(shapes),
            pa.array(pixels, pa.binary()),
            pa.array(sums, mask=shapes[:, 0] < 0),
        ]

    fields = f"{_SHAPE_FIELDS}, pixels binary, pixel_sum bigint"
    return append_columns(
        images_df, decode_batch, fields, drop=["content"], max_rows=2048
    )


def preprocess_images(
    images_df: DataFrame,
    views: Sequence[TensorView] = (TENSOR,),
    augmenter: Augmenter | None = None,
    drop: Sequence[str] = (),
    reader: ImageReader = PNG_READER,
) -> DataFrame:
    """Add the ``probe_images`` columns and replace ``content`` with the given ``views`` of the model input.

    Unreadable images produce null arrays, or zeros in a packed view.
    """

    def preprocess_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        shapes, rendered = render_batch(batch, views, augmenter, reader)
        return _shape_columns(shapes) + [
            (
                pack_rows(values)
                if view.packed
                else from_matrix(values, present=shapes[:, 0] > 0)
            )
            for view, values in zip(views, rendered, strict=True)
        ]

    fields = ", ".join([_SHAPE_FIELDS, *(view.field for view in views)])
    return append_columns(
        images_df,
        preprocess_batch,
        fields,
        ["content", *drop],
        min(view.max_rows for view in views),
    )


def render_batch(
    batch: pa.RecordBatch,
    views: Sequence[TensorView],
    augmenter: Augmenter | None = None,
    reader: ImageReader = PNG_READER,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the source shape of each image in a batch (-1 if unreadable) and one matrix per view."""
    shapes = _init_shapes(batch)
    rendered = [np.zeros((batch.num_rows, view.size), view.dtype) for view in views]
    for stack in reader.stacks(batch["content"].to_pylist()):
        shapes[stack.rows] = stack.shape
        for rows, images, cutout_masks in (
            augmenter(stack, batch) if augmenter else [(stack.rows, stack.pixels, None)]
        ):
            for view, values in zip(views, rendered, strict=True):
                values[rows] = view.render(images, cutout_masks)
    return shapes, rendered


def _single_image_stack(
    row: int, shape: png.ImageShape, pixels: np.ndarray
) -> png.ImageStack:
    return png.ImageStack(np.array([row]), shape, pixels.transpose(2, 0, 1)[None])


def _init_shapes(batch: pa.RecordBatch) -> np.ndarray:
    return np.full(
        (batch.num_rows, len(_UNREADABLE_SHAPE)), _UNREADABLE_SHAPE, np.int32
    )


def _shape_columns(shapes: np.ndarray) -> list[pa.Array]:
    return [pa.array(shapes[:, 0] > 0), *map(pa.array, shapes.T)]
