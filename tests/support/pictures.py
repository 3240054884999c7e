"""Synthetic image files and reference implementations of image operations."""

import math
import struct
import zlib

import numpy as np
from pyspark.sql import SparkSession

PNG_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def encode_raw_png(
    rows: list[bytes],
    width: int,
    bit_depth: int,
    colour_type: int,
    palette: bytes = b"",
) -> bytes:
    """Encode raw scanlines as a PNG with the given bit depth and colour type."""
    chunks = {
        b"IHDR": struct.pack(
            ">2I5B", width, len(rows), bit_depth, colour_type, 0, 0, 0
        ),
        **({b"PLTE": palette} if palette else {}),
        b"IDAT": zlib.compress(b"".join(b"\0" + row for row in rows)),
        b"IEND": b"",
    }
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks.items()
    )


def encode_png(pixels: np.ndarray) -> bytes:
    """A PNG file of height x width x channel bytes: grey, grey with alpha, RGB or RGBA."""
    _, width, channels = pixels.shape
    return encode_raw_png(
        [row.tobytes() for row in pixels.astype(np.uint8)],
        width,
        8,
        PNG_COLOUR_TYPES[channels],
    )


def make_solid_png(*colour: int, height: int = 6, width: int = 9) -> bytes:
    """Create a solid-colour PNG."""
    return encode_png(np.full((height, width, len(colour)), colour))


def with_thumbnail(jpeg: bytes, thumbnail: bytes) -> bytes:
    """Return the JPEG with ``thumbnail`` embedded in an EXIF segment."""
    return (
        jpeg[:2]
        + b"\xff\xe1"
        + struct.pack(">H", len(thumbnail) + 8)
        + b"Exif\0\0"
        + thumbnail
        + jpeg[2:]
    )


def decode_colour_jpeg(spark: SparkSession, content: bytes) -> np.ndarray:
    """Decode a colour JPEG to an RGB array using Java ImageIO."""
    jvm = spark.sparkContext._jvm
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))
    bgr_pixels = np.frombuffer(image.getRaster().getDataBuffer().getData(), np.uint8)
    return bgr_pixels.reshape(image.getHeight(), image.getWidth(), 3)[:, :, ::-1]


def reference_lanczos(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize an image to ``size`` x ``size`` with Lanczos-3 resampling, one output row at a time."""

    def kernel(x: float) -> float:
        if abs(x) >= 3:
            return 0.0
        return (
            3 * math.sin(math.pi * x) * math.sin(math.pi * x / 3) / (math.pi * x) ** 2
            if x
            else 1.0
        )

    def resample_rows(rows: np.ndarray) -> np.ndarray:
        scale, output_rows = len(rows) / size, []
        for dst_y in range(size):
            weights = [
                kernel((src_y + 0.5 - (dst_y + 0.5) * scale) / max(scale, 1))
                for src_y in range(len(rows))
            ]
            output_rows.append(np.average(rows, axis=0, weights=weights))
        return np.array(output_rows).swapaxes(0, 1)

    return np.rint(resample_rows(resample_rows(pixels.astype(float)))).clip(0, 255)
