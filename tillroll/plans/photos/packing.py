"""Compact many small photo files into a single Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import zero_pad_id
from tillroll.plans.fashion import read_article_labels
from tillroll.plans.photos.resizing import read_resized, resize_photos
from tillroll.plans.photos.store import article_of_file, is_photo, stored_files
from tillroll.registry import job
from tillroll.sources.files import with_content
from tillroll.sources.storage import write_parquet
from tillroll.sources.tables import read_table
from tillroll.workspace import resolve_output_folder

PACKED_IMAGES_DIR = "images_data"


@job
def pack_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack every non-empty file in the photo store into one Parquet table of article IDs and raw bytes."""
    files = with_content(stored_files(spark, input_dir).filter("n_bytes > 0"))
    return write_parquet(
        files.select(article_of_file(), "content"),
        f"{resolve_output_folder(spark, output_dir)}/{PACKED_IMAGES_DIR}",
    )


@job
def resize_and_pack_images(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resize any unprocessed photos, then pack all resized photos into one Parquet table."""
    folder = resolve_output_folder(spark, output_dir)
    resize_photos(stored_files(spark, input_dir), folder)
    images = read_resized(spark, folder).select(
        article_of_file(), "height", "width", "channels", "content"
    )
    return write_parquet(images, f"{folder}/{PACKED_IMAGES_DIR}")


@job
def article_image_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sold article with its units sold and first photo, including articles that have no photo.

    The photo is selected by minimum path. Its bytes are loaded last and written out, but omitted from the result.
    """
    sales = (
        read_table(spark, input_dir, "fashion_transactions")
        .groupBy("article_id")
        .agg(F.count("*").alias("units"))
    )
    sold_articles = read_article_labels(
        spark, input_dir, "prod_name", "prod_name"
    ).join(sales, "article_id")
    photos = stored_files(spark, input_dir).filter(is_photo()).filter("n_bytes > 0")
    photo_summary = photos.groupBy(article_of_file().alias("image_key")).agg(
        F.count("*").alias("n_photos"), F.min("file_path").alias("file_path")
    )

    first_photos = photo_summary.join(photos, "file_path")
    joined = sold_articles.withColumn("image_key", zero_pad_id("article_id")).join(
        first_photos, "image_key", "left"
    )
    catalogue = (
        with_content(joined)
        .fillna({"n_photos": 0})
        .select(
            "article_id",
            "image_key",
            "prod_name",
            "units",
            "n_photos",
            "file_path",
            "n_bytes",
            "content",
        )
    )
    return write_parquet(
        catalogue, f"{resolve_output_folder(spark, output_dir)}/article_image_catalog"
    ).drop("content")
