"""Streaming ingestion of photo files into the packed photo table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ordering import get_rows_to_upsert
from tillroll.plans.photos.store import article_of_file, is_photo
from tillroll.registry import job
from tillroll.sources.versioned import UpsertTable
from tillroll.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_stream,
    run_batches,
)


@job
def stream_pack_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest photo of each article into the packed table, ignoring older photos that arrive late.

    Incoming photos are compared with stored ones by modification time and path, without reading the stored content.
    """
    files = read_stream(spark, input_dir, "article_images", pace).filter(is_photo())
    photos = files.select(
        article_of_file(), "*", F.length("content").cast("bigint").alias("n_bytes")
    )
    table = UpsertTable(
        spark, f"{output_dir}/packed_images", photos.schema, ["article_id"]
    )

    def upsert_latest_photos(batch: DataFrame, version: int) -> None:
        existing = table.read(
            before=version, only=batch.select("article_id").distinct()
        ).drop("content")
        table.upsert(
            get_rows_to_upsert(
                batch, existing, table.keys, [F.desc("modified_at"), "file_path"]
            ),
            version,
        )

    run_batches(
        photos.filter("n_bytes > 0"),
        upsert_latest_photos,
        "packed_images",
        output_dir,
        pace,
    )
    return table.read().select("article_id", "file_path", "n_bytes", "content")
