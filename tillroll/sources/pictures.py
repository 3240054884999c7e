"""Decode JPEG and PNG files on the executors using Spark's built-in codecs."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.functions.text import path_basename
from tillroll.limits import MAX_PHOTOS_PER_BATCH
from tillroll.sources.files import with_content, write_files
from tillroll.sources.jpeg import reaches_its_end
from tillroll.sources.storage import read_parquet, write_parquet
from tillroll.workspace import new_scratch_path, scratch_scope

JPEG_START = b"\xff\xd8\xff"
PNG_START = b"\x89PNG\r\n\x1a\n"
# A PNG's layout is its hex-encoded bit depth and colour type. Spark keeps only the low byte of 16-bit greyscale, so
# those headers are patched to the 8-bit layout with the same bytes per pixel, whose first channel is the high byte.
PNG_LAYOUT_POSITION = 25
EIGHT_BIT_LAYOUTS = {"1000": "0804", "1004": "0806"}
# Output channel counts for the greyscale colour types, without and with alpha.
GREY_PNG_CHANNELS = {"00": 1, "04": 4}
# Hash partitioning produces uneven chunks, so target a size slightly below the limit.
CHUNK_FILL_RATIO = 0.9
# Spark lists up to 32 directories on the driver; above that, it lists them in parallel on the executors.
SCRATCH_FOLDERS, PICTURES_PER_FOLDER = 32, 512
CODEGEN_MODE_KEY = "spark.sql.codegen.factoryMode"
PICTURES_PER_TASK = 256
PICTURES_PER_BATCH = 16


@dataclass(frozen=True)
class Picture:
    """A decoded image. ``pixels`` is a height x width x channel byte array in Spark's format: grey, BGR or BGRA."""

    file_path: str
    pixels: np.ndarray


FeatureExtractor = Callable[[Picture], tuple]
BatchFeatureExtractor = Callable[[Iterable[Picture]], Iterable[tuple]]


def to_rgb(pixels: np.ndarray) -> np.ndarray:
    """Convert pixels to RGB. Greyscale is replicated across channels, and alpha is dropped without blending."""
    planes = np.moveaxis(pixels, -1, 0)
    return np.moveaxis(planes[[0, 0, 0] if len(planes) == 1 else [2, 1, 0]], 0, -1)


def split_into_chunks(files_df: DataFrame) -> list[DataFrame]:
    """Hash-partition files into chunks of bounded size. Files with the same basename go to the same chunk."""
    n_files = files_df.count()
    limit = MAX_PHOTOS_PER_BATCH.of(files_df)
    if n_files <= limit:
        return [files_df]
    n_chunks = math.ceil(n_files / (limit * CHUNK_FILL_RATIO))
    chunked_df = files_df.withColumn(
        "_wave", F.pmod(F.xxhash64(path_basename("file_path")), F.lit(n_chunks))
    )
    staged_df = write_parquet(
        chunked_df.hint("rebalance", "_wave"),
        new_scratch_path(files_df.sparkSession),
        ["_wave"],
    )
    return [
        staged_df.where(F.col("_wave") == chunk_id).drop("_wave")
        for chunk_id in range(n_chunks)
    ]


def map_pictures(
    files_df: DataFrame,
    extractor: FeatureExtractor,
    feature_ddl: str,
    path: str | None = None,
) -> DataFrame:
    """Apply ``extractor`` to each decodable image and write ``file_path`` and the ``feature_ddl`` columns to Parquet.

    The image format is detected from the content, never the file name. Decoding and feature extraction run in the
    same task. The output overwrites the table at ``path``, if given.
    """
    return map_picture_batches(
        files_df, lambda pictures: map(extractor, pictures), feature_ddl, path
    )


def map_picture_batches(
    files_df: DataFrame,
    extractor: BatchFeatureExtractor,
    feature_ddl: str,
    path: str | None = None,
) -> DataFrame:
    """Like ``map_pictures``, but call ``extractor`` on small batches of images."""
    spark = files_df.sparkSession
    schema = StructType.fromDDL(f"file_path string, {feature_ddl}")
    path = path or new_scratch_path(spark)
    arrow_schema = to_arrow_schema(schema)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PICTURES_PER_BATCH):
                pictures = list(_iter_pictures(batch.slice(start, PICTURES_PER_BATCH)))
                rows = [
                    (picture.file_path, *features)
                    for picture, features in zip(pictures, extractor(pictures))
                ]
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=arrow_schema
                )

    for chunk_id, chunk_df in enumerate(split_into_chunks(files_df)):
        with scratch_scope(spark), _disable_codegen(spark):
            _decode_pictures(chunk_df).mapInArrow(
                extract_features, schema
            ).write.parquet(path, "append" if chunk_id else "overwrite")
    return read_parquet(spark, path, schema)


@contextmanager
def _disable_codegen(spark: SparkSession) -> Iterator[None]:
    """Disable codegen for this thread's tasks, because the image source regenerates code for each single-row file."""
    previous_mode = spark.sparkContext.getLocalProperty(CODEGEN_MODE_KEY)
    spark.sparkContext.setLocalProperty(CODEGEN_MODE_KEY, "NO_CODEGEN")
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(CODEGEN_MODE_KEY, previous_mode)


def _decode_pictures(files_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``layout``, ``height``, ``width`` and ``data`` for each image that Spark can decode.

    Spark's image source only loads whole directories, so the selected files are staged in a scratch directory. Each
    copy is named with its hex-encoded path, which is safe on any filesystem and can be decoded without a join.
    """
    spark = files_df.sparkSession
    scratch_dir = new_scratch_path(files_df.sparkSession, "pictures")
    n_dirs = max(SCRATCH_FOLDERS, files_df.count() // PICTURES_PER_FOLDER)
    n_files = write_files(
        _prepare_scratch_copies(
            _filter_complete_pictures(with_content(files_df)), n_dirs
        ),
        scratch_dir,
    )

    hex_path, layout = (
        F.regexp_extract("image.origin", r"/n\d+/([0-9A-F/]+)\.(\w+)$", group)
        for group in (1, 2)
    )
    file_path = F.unhex(F.replace(hex_path, F.lit("/"))).cast("string")
    images_df = spark.read.load(
        scratch_dir, "image", recursiveFileLookup=True, dropInvalid=True
    )
    decoded_df = images_df.select(
        file_path, layout, "image.height", "image.width", "image.data"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_files // PICTURES_PER_TASK
    )
    return decoded_df.toDF("file_path", "layout", "height", "width", "data").coalesce(
        n_partitions
    )


def _prepare_scratch_copies(files_df: DataFrame, n_dirs: int) -> DataFrame:
    content = F.col("content")
    is_png = F.startswith(content, F.lit(PNG_START))
    layout = F.when(
        is_png, F.hex(F.substring(content, PNG_LAYOUT_POSITION, 2))
    ).otherwise("jpeg")
    patched_contents = (
        F.when(
            layout == layout_16bit,
            F.overlay(content, F.lit(bytes.fromhex(layout_8bit)), PNG_LAYOUT_POSITION),
        )
        for layout_16bit, layout_8bit in EIGHT_BIT_LAYOUTS.items()
    )
    dir_id = F.pmod(F.hash("file_path"), F.lit(n_dirs))
    hex_path = F.regexp_replace(F.hex("file_path"), "(.{200})(?=.)", "$1/")
    copy_path = F.format_string("n%d/%s.%s", dir_id, hex_path, layout)
    return files_df.select(
        copy_path.alias("file_path"),
        F.coalesce(*patched_contents, content).alias("content"),
    )


def _filter_complete_pictures(files_df: DataFrame) -> DataFrame:
    """Keep PNG files and complete JPEG files. The decoder would pad a truncated JPEG with grey."""

    def is_complete(content: bytes) -> bool:
        return content.startswith(PNG_START) or (
            content.startswith(JPEG_START) and reaches_its_end(content)
        )

    def filter_complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(
                [is_complete(content.as_py() or b"") for content in batch["content"]]
            )
            for batch in batches
        )

    return files_df.select("file_path", "content").mapInArrow(
        filter_complete, "file_path string, content binary"
    )


def _iter_pictures(batch: pa.RecordBatch) -> Iterator[Picture]:
    for file_path, layout, height, width, data in zip(*batch.columns):
        pixels = np.frombuffer(data.as_buffer(), np.uint8).reshape(
            height.as_py(), width.as_py(), -1
        )
        if n_channels := GREY_PNG_CHANNELS.get(layout.as_py()[2:]):
            pixels = to_rgb(pixels)[..., [0] * n_channels]
        yield Picture(file_path.as_py(), pixels)
