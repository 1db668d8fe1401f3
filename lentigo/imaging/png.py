"""Just enough PNG for a task to open the tiles in its batch: 8 bits deep and not interlaced."""

import struct
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_HEADER = struct.Struct(">IIBBBBB")
# Samples per pixel by PNG colour type: grey, RGB, grey with alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}
_PIXELS_PER_DECODE = 2_000_000
_PIXELS_PER_STACK = 50_000


class ImageShape(NamedTuple):
    """An image's size in pixels and its samples per pixel, as stored."""

    height: int
    width: int
    channels: int


class ImageStack(NamedTuple):
    """Images of one shape: their ``rows`` in the batch, and RGB ``pixels`` by image, channel, y, x."""

    rows: np.ndarray
    shape: ImageShape
    pixels: np.ndarray


def inflate(content: bytes | None) -> tuple[ImageShape, bytes] | None:
    """The shape and the still filtered scanlines of a complete PNG; None for anything else."""
    if not content or not content.startswith(_SIGNATURE):
        return None
    try:
        chunks = _parse_chunks(content)
        width, height, depth, colour, _, _, interlaced = _HEADER.unpack(chunks[b"IHDR"])
        if (
            depth != 8
            or interlaced
            or colour not in _CHANNELS
            or not width
            or not height
        ):
            return None
        stride = 1 + width * _CHANNELS[colour]
        inflater = zlib.decompressobj()
        lines = inflater.decompress(
            chunks[b"IDAT"], min(height * stride + 1, sys.maxsize)
        )
    except (ValueError, struct.error, zlib.error):
        return None
    complete = (
        inflater.eof and len(lines) == height * stride and max(lines[::stride]) <= 4
    )
    return (ImageShape(height, width, _CHANNELS[colour]), lines) if complete else None


def decode(contents: Sequence[bytes | None]) -> Iterator[ImageStack]:
    """The readable images of a batch, in stacks of bounded size. Equal files are decoded once."""
    rows_of = defaultdict(list)
    for row, content in enumerate(contents):
        rows_of[content].append(row)
    files_of = defaultdict(list)
    for content, rows in rows_of.items():
        if opened := inflate(content):
            files_of[opened[0]].append((opened[1], rows))
    for shape, files in files_of.items():
        area = shape.height * shape.width
        for group in _runs(files, _PIXELS_PER_DECODE // area):
            lines, uses = zip(*group, strict=True)
            pixels = _unfilter(lines, shape)[
                :, [0, 1, 2] if shape.channels >= 3 else [0, 0, 0]
            ]
            pairs = np.array(
                [(row, image) for image, rows in enumerate(uses) for row in rows]
            )
            for run in _runs(pairs, _PIXELS_PER_STACK // area):
                yield ImageStack(
                    run[:, 0], shape, np.ascontiguousarray(pixels[run[:, 1]])
                )


def encode(pixels: np.ndarray) -> bytes:
    """A PNG of RGB bytes that are ordered by y, x and channel."""
    height, width, _ = pixels.shape
    lines = np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0)))
    chunks = (
        b"IHDR" + _HEADER.pack(width, height, 8, 2, 0, 0, 0),
        b"IDAT" + zlib.compress(lines.tobytes()),
        b"IEND",
    )
    return _SIGNATURE + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


def _runs(items: Sequence, size: int) -> Iterator[Sequence]:
    size = max(size, 1)
    return (items[start : start + size] for start in range(0, len(items), size))


def _parse_chunks(content: bytes) -> dict[bytes, bytearray]:
    """The data of each kind of chunk, up to the closing one."""
    chunks = defaultdict(bytearray)
    position = len(_SIGNATURE)
    while b"IEND" not in chunks:
        size, kind = struct.unpack_from(">I4s", content, position)
        end = position + 8 + size
        if struct.unpack_from(">I", content, end) != (
            zlib.crc32(content[position + 4 : end]),
        ):
            raise ValueError("checksum mismatch")
        chunks[kind] += content[position + 8 : end]
        position = end + 4
    return chunks


def _unfilter(files: Sequence[bytes], shape: ImageShape) -> np.ndarray:
    """Undo the row filters of many images at once.

    A pixel depends on its left, upper and upper-left neighbours only, so a whole anti-diagonal of
    every image is restored in one vectorised step.
    """
    height, width, channels = shape
    lines = np.frombuffer(b"".join(files), np.uint8).reshape(len(files), height, -1)
    kinds = np.repeat(lines[:, :, 0].T, channels, axis=1)
    canvas = np.zeros((height + 1, width + 1, len(files), channels), np.int16)
    canvas[1:, 1:] = lines[:, :, 1:].reshape(len(files), *shape).transpose(1, 2, 0, 3)
    cells = canvas.reshape(-1, len(files) * channels)
    for diagonal in range(height + width - 1):
        top = max(0, diagonal - width + 1)
        bottom = min(height - 1, diagonal)
        start, stop = (top + 1) * width + diagonal + 2, (
            bottom + 1
        ) * width + diagonal + 3
        here, left, up, corner = (
            cells[start - by : stop - by : width] for by in (0, 1, width + 1, width + 2)
        )
        to_left = abs(up - corner)
        to_up = abs(left - corner)
        to_corner = abs(left + up - 2 * corner)
        paeth = np.where(
            (to_left <= to_up) & (to_left <= to_corner),
            left,
            np.where(to_up <= to_corner, up, corner),
        )
        kind = kinds[top : bottom + 1]
        here += (
            (kind == 1) * left
            + (kind == 2) * up
            + (kind == 3) * ((left + up) >> 1)
            + (kind == 4) * paeth
        )
        here &= 0xFF
    return canvas[1:, 1:].transpose(2, 3, 0, 1).astype(np.uint8, order="C")
