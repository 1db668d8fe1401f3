"""Brute-force reference implementations for checking the library's optimized code."""

import math
import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
COLOUR_TYPES = {1: 0, 3: 2, 4: 6}


def compute_partial_auc(rows, score_column="score"):
    """Compute the ROC AUC above a true-positive rate of 0.8 by iterating over positives in ascending score order."""
    rows = [row for row in rows if row[score_column] is not None]
    positives, negatives = (
        np.sort([row[score_column] for row in rows if row["target"] == label])
        for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    area = 0.0
    for rank, value in enumerate(positives):
        height = min(1, max(0, 0.2 * len(positives) - rank))
        tie_fraction = (rank - (positives < value).sum() + height / 2) / (
            positives == value
        ).sum()
        area += height * (
            (negatives < value).sum() + tie_fraction * (negatives == value).sum()
        )
    return area / len(positives) / len(negatives)


def _predict_sample(filter_type, left, up, upper_left):
    paeth = min(
        (left, up, upper_left),
        key=lambda neighbour: abs(left + up - upper_left - neighbour),
    )
    return (0, left, up, (left + up) // 2, paeth)[filter_type]


def _get_neighbours(scanlines, y, i, channels):
    def get_sample(row, col):
        return scanlines[row][col] if row >= 0 and col >= 0 else 0

    return (
        get_sample(y, i - channels),
        get_sample(y - 1, i),
        get_sample(y - 1, i - channels),
    )


def _encode_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def write_png(samples, filters):
    """Encode a (height, width, channels) array as a PNG with one filter type per scanline and two IDAT chunks."""
    height, width, channels = samples.shape
    scanlines = samples.reshape(height, -1).tolist()
    filtered = bytearray()
    for y, filter_type in enumerate(filters):
        filtered.append(filter_type)
        for i, value in enumerate(scanlines[y]):
            filtered.append(
                (
                    value
                    - _predict_sample(
                        filter_type, *_get_neighbours(scanlines, y, i, channels)
                    )
                )
                % 256
            )
    data = zlib.compress(filtered)
    header = struct.pack(">IIBBBBB", width, height, 8, COLOUR_TYPES[channels], 0, 0, 0)
    chunks = [
        (b"IHDR", header),
        (b"tEXt", b"a\0b"),
        (b"IDAT", data[:5]),
        (b"IDAT", data[5:]),
        (b"IEND", b""),
    ]
    return PNG_SIGNATURE + b"".join(_encode_chunk(*chunk) for chunk in chunks)


def read_png(content):
    """Decode a PNG into a (height, width, 3) RGB array, or return None if the file is incomplete."""
    if (
        not content
        or not content.startswith(PNG_SIGNATURE)
        or not content.endswith(_encode_chunk(b"IEND", b""))
    ):
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", content[16:26])
    channels = {type_code: n for n, type_code in COLOUR_TYPES.items()}[colour_type]
    offset, data = 8, b""
    while offset < len(content):
        size, chunk_type = struct.unpack(">I4s", content[offset : offset + 8])
        data += (
            content[offset + 8 : offset + 8 + size] if chunk_type == b"IDAT" else b""
        )
        offset += size + 12
    scanlines = []
    for y, (filter_type, *filtered) in enumerate(
        np.frombuffer(zlib.decompress(data), np.uint8).reshape(height, -1).tolist()
    ):
        scanlines.append([])
        for i, value in enumerate(filtered):
            scanlines[y].append(
                (
                    value
                    + _predict_sample(
                        filter_type, *_get_neighbours(scanlines, y, i, channels)
                    )
                )
                % 256
            )
    samples = np.array(scanlines, np.uint8).reshape(height, width, channels)
    return samples.repeat(3, axis=2) if channels == 1 else samples[:, :, :3]


def resize(image, size):
    for axis in (0, 1):
        n = image.shape[axis]
        slices = []
        for i in range(size):
            position = min(max((i + 0.5) * n / size - 0.5, 0), n - 1)
            low, weight = int(position), float(position % 1)
            slices.append(
                image.take(low, axis) * (1 - weight)
                + image.take(min(low + 1, n - 1), axis) * weight
            )
        image = np.stack(slices, axis)
    return image


def image_to_tensor(image):
    """Resize and normalize an image into a (channels, height, width) model input."""
    return (
        (resize(image, 128) / 255 - [0.485, 0.456, 0.406]) / [0.229, 0.224, 0.225]
    ).transpose(2, 0, 1)


def cell_means(tensor):
    return tensor.reshape(3, 8, 16, 8, 16).mean(axis=(2, 4)).ravel()


def cell_means_by_id(images):
    decoded = {row["image_id"]: read_png(row["content"]) for row in images}
    return {
        image_id: cell_means(image_to_tensor(image))
        for image_id, image in decoded.items()
        if image is not None
    }


def mean_image_probability(models, inputs):
    if inputs is None or not models:
        return None
    logits = np.array(
        [
            [m[f"bias_{k}"] + np.dot(m[f"weights_{k}"], inputs) for k in (0, 1)]
            for m in models
        ]
    )
    return float(np.mean(1 / (1 + np.exp(logits[:, 0] - logits[:, 1]))))


def tree_probability(model, features):
    return (1 + math.tanh(tree_margin(model, features) / 2)) / 2


def tree_margin(model, features):
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}
    margin = model["base_margin"]
    for tree in {tree for tree, _ in nodes}:
        node = nodes[tree, 1]
        while node["feature"] is not None:
            value = features.get(node["feature"])
            goes_left = (
                node["missing_left"]
                if value is None or math.isnan(value)
                else value < node["threshold"]
            )
            node = nodes[tree, 2 * node["node"] + (not goes_left)]
        margin += node["leaf"]
    return margin
