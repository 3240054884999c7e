"""Resize photos to fixed dimensions and write them as JPEG files or a table of pixels."""

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.functions.text import path_basename
from tillroll.operators.joins import lookup_join
from tillroll.plans.photos.store import (
    MODEL_SIDE,
    PHOTO_SUFFIX,
    is_photo,
    square_rgb,
    stored_files,
)
from tillroll.registry import job
from tillroll.sources import storage
from tillroll.sources.files import find_files, list_files, with_content, write_files
from tillroll.sources.jpeg import encode_jpeg, read_header
from tillroll.sources.pictures import Picture, split_into_chunks, map_pictures
from tillroll.sources.schemas import INT, STRING, columns
from tillroll.workspace import materialize, resolve_output_folder, release_materialized

log = logging.getLogger(__name__)

RESIZED_IMAGES_DIR = "images_resized"
JPEG_QUALITY = 85
JPEG_HEADER_SCHEMA = columns(height=INT, width=INT, channels=INT, comment=STRING)
RGB_LUMA_WEIGHTS = np.array([0.299, 0.587, 0.114])


@job
def resize_image_set(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resize every photo to a 224x224 RGB JPEG in a flat directory, and return each filename's status and content."""
    folder = resolve_output_folder(spark, output_dir)
    filenames = resize_photos(stored_files(spark, input_dir), folder)
    is_ok = F.isnotnull("file_path").alias("ok")
    return read_resized(spark, folder, filenames).select(
        "filename", "source_path", is_ok, "height", "width", "content"
    )


@job
def resume_image_resize(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Resume an interrupted resize job and report each filename as skipped, resized or failed."""
    filenames = resize_photos(stored_files(spark, input_dir), output_dir)
    status = (
        F.when(F.col("was_done"), "skipped")
        .when(F.isnotnull("file_path"), "resized")
        .otherwise("failed")
    )
    return read_resized(spark, output_dir, filenames).select(
        "filename", status.alias("status"), "source_path"
    )


def resize_photos(
    files: DataFrame,
    output_dir: str,
    size: int = MODEL_SIDE,
    quality: int = JPEG_QUALITY,
) -> DataFrame:
    """Write a resized JPEG for each unprocessed filename, using its first decodable source path in sort order.

    Progress is tracked only by the files in the output directory, and each stores its source path in a JPEG comment.
    Files that fail to decode are listed in ``bad_photos`` and retried on the next run.
    Returns one row per ``filename``, with ``was_done`` indicating whether its output existed before this run.
    """
    spark = files.sparkSession
    resized_dir = f"{output_dir}/{RESIZED_IMAGES_DIR}"
    photos = files.where(is_photo()).withColumn("filename", path_basename("file_path"))
    n_photos = photos.count()
    if not n_photos:
        raise storage.MissingInputError(
            f"There is no file ending in {PHOTO_SUFFIX} to resize."
        )

    def to_jpeg(picture: Picture) -> tuple[bytes]:
        return (
            encode_jpeg(square_rgb(picture, size), quality, comment=picture.file_path),
        )

    filenames = photos.select("filename").distinct()
    existing_filenames = _find_existing_filenames(filenames, resized_dir)
    pending = lookup_join(photos, existing_filenames, "filename", "left_anti")
    decoded_dfs = []
    for chunk in split_into_chunks(pending):
        resized = map_pictures(chunk, to_jpeg, "content binary").withColumn(
            "filename", path_basename("file_path")
        )
        sources = resized.groupBy("filename").agg(
            F.min("file_path").alias("first"), F.count("*").alias("n_sources")
        )
        candidates = lookup_join(
            resized, materialize(sources.where("n_sources > 1")), "filename", "left"
        )
        deduplicated = candidates.where("first IS NULL OR file_path = first")
        write_files(
            deduplicated.withColumn("file_path", F.col("filename")), resized_dir
        )
        decoded_dfs.append(materialize(resized.select("file_path")))
        release_materialized(resized)

    failed_paths = pending.select("file_path").join(
        reduce(DataFrame.union, decoded_dfs), "file_path", "left_anti"
    )
    n_failed = storage.write_parquet(failed_paths, f"{output_dir}/bad_photos").count()
    log.info(
        "%d of %d photos are resized; any others are listed in bad_photos",
        n_photos - n_failed,
        n_photos,
    )
    return filenames.join(
        existing_filenames.withColumn("was_done", F.lit(True)), "filename", "left"
    ).fillna(False)


def _find_existing_filenames(filenames: DataFrame, folder: str) -> DataFrame:
    if not storage.exists(filenames.sparkSession, folder):
        return storage.create_empty_df(filenames.sparkSession, filenames.schema)
    return find_files(filenames.toDF("file_path"), folder).select(
        F.col("file_path").alias("filename")
    )


def read_resized(
    spark: SparkSession, output_dir: str, filenames: DataFrame | None = None
) -> DataFrame:
    """Read the resized files with their ``content``, ``source_path``, ``height``, ``width`` and ``channels``.

    If ``filenames`` is given, left join it to the files, keeping its rows and columns with nulls for missing files.
    """
    header_type = to_arrow_type(JPEG_HEADER_SCHEMA)

    @F.arrow_udf(JPEG_HEADER_SCHEMA)
    def parse_header(contents: pa.Array) -> pa.Array:
        return pa.array(
            [read_header(content or b"") for content in contents.to_pylist()],
            header_type,
        )

    if filenames is None:
        files = list_files(spark, f"{output_dir}/{RESIZED_IMAGES_DIR}")
    else:
        existing_files = find_files(
            filenames.selectExpr("filename AS file_path"),
            f"{output_dir}/{RESIZED_IMAGES_DIR}",
        )
        files = filenames.join(
            existing_files, F.col("filename") == F.col("file_path"), "left"
        )
    files_with_metadata = (
        with_content(files)
        .withColumn("header", parse_header("content"))
        .select("*", "header.*")
    )
    return files_with_metadata.drop("header").withColumnRenamed(
        "comment", "source_path"
    )


@job
def image_resize_pixels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each photo as uncompressed 224x224 RGB pixels in row-major order, for use as model input.

    The returned DataFrame omits the pixels and keeps the luma values along the diagonal as a compact fingerprint.
    """

    def to_pixels(picture: Picture) -> tuple[int, int, int, np.ndarray, bytes]:
        pixels = square_rgb(picture)
        return (
            *picture.pixels.shape[:2],
            pixels.size,
            RGB_LUMA_WEIGHTS @ pixels.diagonal(),
            pixels.tobytes(),
        )

    return map_pictures(
        stored_files(spark, input_dir).where(is_photo()),
        to_pixels,
        "source_height int, source_width int, n_bytes int, diagonal array<double>, pixels binary",
        f"{resolve_output_folder(spark, output_dir)}/image_pixels",
    ).drop("pixels")
