"""Data quality checks for the photo store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.photos.store import stored_files
from tillroll.registry import job
from tillroll.sources.pictures import Picture, map_pictures, to_rgb
from tillroll.sources.storage import write_parquet
from tillroll.workspace import resolve_output_folder


@job
def image_decode_rgb(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every file regardless of extension, report its dimensions and mean RGB, and quarantine invalid files."""
    files = stored_files(spark, input_dir)
    image_stats = map_pictures(
        files,
        _compute_image_stats,
        "height int, width int, channels int, mean_red double, mean_green double, mean_blue double",
    )
    status = (
        F.when(F.isnotnull("height"), "ok")
        .when(F.col("n_bytes") == 0, "empty")
        .otherwise("undecodable")
    )
    joined = files.select("file_path", "n_bytes").join(image_stats, "file_path", "left")
    report = joined.select(
        "file_path", status.alias("status"), *image_stats.columns[1:]
    )

    invalid_files = report.filter("status != 'ok'").select("file_path", "status")
    write_parquet(
        invalid_files, f"{resolve_output_folder(spark, output_dir)}/image_quarantine"
    )
    return report


def _compute_image_stats(picture: Picture) -> tuple:
    return *picture.pixels.shape, *to_rgb(picture.pixels.mean(axis=0).mean(axis=0))
