"""Tests for image decoding, preprocessing and augmentation against per-pixel reference implementations."""

import colorsys
import math
import tracemalloc

import numpy as np
import pytest

from lentigo.imaging import png
from lentigo.plans.sampling import epoch_samples
from tests import brute_force
from tests.support import read_rows

RNG = np.random.default_rng(5)
SHAPES = [(1, 1), (1, 7), (6, 1), (2, 2), (9, 14), (40, 33)]


def random_image_batch(height, width, batch_size=4):
    return RNG.integers(0, 256, (batch_size, 3, height, width)).astype(np.float32)


def readable(input_dir, table):
    decoded = {
        row["image_id"]: brute_force.read_png(row["content"])
        for row in read_rows(input_dir, table)
    }
    return {image_id: image for image_id, image in decoded.items() if image is not None}


def assert_proportion_close(count, total, probability):
    assert abs(count / total - probability) <= 5 * math.sqrt(
        probability * (1 - probability) / total
    )


def test_all_png_filters_and_colour_types_round_trip():
    originals = [
        RNG.integers(0, 256, (*shape, channels), np.uint8)
        for shape in SHAPES * 3
        for channels in (1, 3, 4)
    ]
    encoded = [
        brute_force.write_png(image, RNG.integers(0, 5, len(image)))
        for image in originals
    ]
    batches = png.decode(encoded + encoded)
    decoded = {
        index: pixels
        for batch in batches
        for index, pixels in zip(batch.rows, batch.pixels, strict=True)
    }
    for index, image in enumerate(originals + originals):
        assert (decoded[index].transpose(1, 2, 0) == image[:, :, :3]).all()


def test_truncated_or_corrupted_png_is_rejected():
    content = png.encode(RNG.integers(0, 256, (4, 5, 3), np.uint8))
    assert png.inflate(content)[0] == (4, 5, 3)
    # Simulate corruption by truncating the file or flipping a bit at each byte offset.
    for i in range(len(content)):
        assert png.inflate(content[:i]) is None
        assert (
            png.inflate(content[:i] + bytes([content[i] ^ 0x10]) + content[i + 1 :])
            is None
        )


def reference_recipe_2(image, params):
    top = params["crop_top"]
    left = params["crop_left"]
    crop = brute_force.resize(image, 144)[
        top : top + params["crop_height"], left : left + params["crop_width"]
    ]
    image = brute_force.resize(crop, 128)[
        :: -1 if params["vflip"] else 1, :: -1 if params["hflip"] else 1
    ]
    if params["angle"] is not None:
        y, x = np.indices((128, 128)) - 63.5
        source = (x - 1j * y) * np.exp(-1j * math.radians(params["angle"]))
        rows, columns = (
            np.rint(63.5 + 64 + offset).astype(int)
            for offset in (-source.imag, source.real)
        )
        image = np.pad(image, ((64, 64), (64, 64), (0, 0)))[rows, columns]
    if params["brightness"] is not None:
        image = np.clip(image * params["brightness"], 0, 255)
        mean_luma = (image @ [0.299, 0.587, 0.114]).mean()
        image = np.clip(mean_luma + (image - mean_luma) * params["contrast"], 0, 255)
    if params["sigma"] is not None:
        kernel = {
            pos: math.exp(-((math.dist(pos, (1, 1)) / params["sigma"]) ** 2) / 2)
            for pos in np.ndindex(3, 3)
        }
        padded = np.pad(image, ((1, 1), (1, 1), (0, 0)), mode="reflect")
        image = sum(
            w * padded[y : y + 128, x : x + 128] for (y, x), w in kernel.items()
        ) / sum(kernel.values())
    return brute_force.image_to_tensor(image)
