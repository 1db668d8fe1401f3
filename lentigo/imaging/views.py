"""The model input tensor and the reduced views of it that jobs can request instead.

Resizing, cutout and average pooling are all linear along each axis. A reduced view is therefore computed by
applying a pair of small matrices to the original image, without materializing its 49,152-value tensor.
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

IMAGE_SIZE = 128
# ImageNet RGB channel means and standard deviations, for pixel values scaled to [0, 1].
CHANNEL_MEANS = np.array([0.485, 0.456, 0.406]).reshape(3, 1, 1)
CHANNEL_STDS = np.array([0.229, 0.224, 0.225]).reshape(3, 1, 1)

_BYTES_PER_BATCH = 16 * 2**20

# Row and column masks for each image's tensor. Pixels selected by both masks are set to black.
CutoutMasks = tuple[np.ndarray, np.ndarray]


@lru_cache(maxsize=1024)
def resize_matrix(n_in: int, n_out: int) -> np.ndarray:
    """Return the bilinear interpolation matrix for one axis, using half-pixel centres and no antialiasing."""
    positions = np.clip((np.arange(n_out) + 0.5) * n_in / n_out - 0.5, 0, n_in - 1)
    return np.maximum(0, 1 - abs(positions[:, None] - np.arange(n_in)))


@dataclass(frozen=True, eq=False)
class TensorView:
    """An array column that holds ``rows @ tensor @ columns.T`` in channel-major order.

    A ``packed`` view is stored as raw bytes instead, for intermediate tables that only other tasks read.
    """

    name: str
    rows: np.ndarray
    columns: np.ndarray
    dtype: type = np.float64
    packed: bool = False

    @property
    def size(self) -> int:
        """The number of values per image."""
        return 3 * len(self.rows) * len(self.columns)

    @property
    def field(self) -> str:
        """The column's name and type as a DDL string."""
        element_type = "float" if self.dtype == np.float32 else "double"
        return (
            f"{self.name} binary"
            if self.packed
            else f"{self.name} array<{element_type}>"
        )

    @property
    def max_rows(self) -> int:
        """The maximum number of output rows, one per image, that a task should hold in memory at once."""
        return max(1, _BYTES_PER_BATCH // (self.size * np.dtype(self.dtype).itemsize))

    def render(
        self, images: np.ndarray, cutout_masks: CutoutMasks | None = None
    ) -> np.ndarray:
        """Resize and normalise a batch of images with values in [0, 255], returning one row per image."""
        compute_dtype = np.float32 if images.dtype == np.float32 else np.float64
        height, width = images.shape[2:]

        def compose_with_resize(matrix: np.ndarray, n_in: int) -> np.ndarray:
            n_out = matrix.shape[-1]
            return (
                matrix if n_in == n_out else matrix @ resize_matrix(n_in, n_out)
            ).astype(compute_dtype)

        def project(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            return (
                compose_with_resize(rows, height)
                @ images
                @ compose_with_resize(columns, width).mT
            )

        values = project(self.rows, self.columns)
        if cutout_masks is not None:
            values -= project(
                self.rows * cutout_masks[0][:, None, None],
                self.columns * cutout_masks[1][:, None, None],
            )
        return ((values / 255 - CHANNEL_MEANS) / CHANNEL_STDS).reshape(len(images), -1)


def tensor_view(size: int) -> TensorView:
    """Return the full-tensor view of an image resized to ``size`` x ``size`` pixels."""
    return TensorView("tensor", np.eye(size), np.eye(size), np.float32)


def to_tensors(images: np.ndarray, size: int) -> np.ndarray:
    """Return the values of ``tensor_view`` in NCHW layout (image, channel, row, column).

    Resizing takes weighted means, so it commutes with normalisation. Normalising first is cheaper for small images.
    """
    height_matrix, width_matrix = (resize_matrix(n, size) for n in images.shape[2:])
    width_resized = (
        (images / np.float64(255) - CHANNEL_MEANS) / CHANNEL_STDS
    ) @ width_matrix.T
    tensors = np.empty((len(images), 3, size, size), np.float32)
    for tensor, image in zip(tensors, width_resized, strict=True):
        tensor[:] = height_matrix @ image
    return tensors


def _avg_pool_matrix(pool_size: int) -> np.ndarray:
    return np.repeat(np.eye(IMAGE_SIZE // pool_size), pool_size, axis=1) / pool_size


_IDENTITY_MATRIX = np.eye(IMAGE_SIZE)
_CELL_POOL_MATRIX = _avg_pool_matrix(16)

TENSOR = tensor_view(IMAGE_SIZE)
CELL_MEANS = TensorView("cell_means", _CELL_POOL_MATRIX, _CELL_POOL_MATRIX)
# Recipes compute in float32, so float64 would double the storage without adding precision.
FLOAT32_CELL_MEANS = TensorView(
    "cell_means", _CELL_POOL_MATRIX, _CELL_POOL_MATRIX, np.float32
)
PACKED_CELL_MEANS = TensorView(
    "inputs", _CELL_POOL_MATRIX, _CELL_POOL_MATRIX, np.float32, packed=True
)
MIDDLE_ROW = TensorView(
    "middle_row", _IDENTITY_MATRIX[[IMAGE_SIZE // 2]], _IDENTITY_MATRIX
)
