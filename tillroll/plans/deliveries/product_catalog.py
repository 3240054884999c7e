"""Upserts of delivered product files into the grocery catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tillroll.operators.ordering import get_rows_to_upsert
from tillroll.plans.deliveries.records import (
    has_invalid_field,
    read_delivered_files,
    parse_text_records,
    cast_fields,
)
from tillroll.registry import job
from tillroll.sources.schemas import INT, STRING, TABLES, columns
from tillroll.sources.storage import finish_swap, swap_in_parquet
from tillroll.sources.tables import read_table
from tillroll.sources.versioned import AppendTable, UpsertTable
from tillroll.workspace import materialize, resolve_output_folder, run_concurrently

PRODUCTS = TABLES["grocery_products"]
# Lineage columns, in order of precedence for picking the latest record. All null for rows from the initial catalog.
LINEAGE_SCHEMA = columns(delivered_at=TimestampNTZType(), file_path=STRING, place=INT)
REJECTED_SCHEMA = columns(file_path=STRING, place=INT, record=STRING)


@job
def upsert_product_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered product files into the catalog, and report each product as inserted, updated or kept.

    The latest record for a product replaces its entire row. Rows carry their delivery lineage, so the merge is
    idempotent and independent of file order. The result is also published as ``grocery_products.parquet``, which the
    other grocery jobs read if ``output_dir`` is the input directory; the previous table is kept alongside it. Rejected
    records are appended to ``rejected_products`` exactly once.
    """
    folder = resolve_output_folder(spark, output_dir)
    published_path = f"{folder}/grocery_products.parquet"
    finish_swap(spark, published_path)
    original = materialize(read_table(spark, input_dir, "grocery_products"))
    catalog = UpsertTable(
        spark,
        f"{folder}/product_catalog",
        StructType([*PRODUCTS, *LINEAGE_SCHEMA]),
        ["product_id"],
    )
    quarantine = AppendTable(spark, f"{folder}/rejected_products", REJECTED_SCHEMA)

    is_valid = (
        (F.col("n_fields") == len(PRODUCTS))
        & F.isnotnull("product_id")
        & ~has_invalid_field(PRODUCTS)
    )
    records = materialize(
        parse_text_records(read_delivered_files(spark, input_dir, "products"), PRODUCTS)
    )
    accepted = records.filter(is_valid).select(
        *cast_fields(PRODUCTS), *LINEAGE_SCHEMA.names
    )
    rejected = records.filter(~is_valid).join(
        quarantine.read(), REJECTED_SCHEMA.names, "left_anti"
    )
    incoming = accepted.unionByName(original, allowMissingColumns=True)
    changes = get_rows_to_upsert(
        incoming,
        catalog.read(),
        catalog.keys,
        [F.desc(name) for name in LINEAGE_SCHEMA.names],
    )
    run_concurrently(
        spark,
        lambda: catalog.upsert(changes, catalog.next_version()),
        lambda: quarantine.append(rejected, quarantine.next_version()),
    )

    published = swap_in_parquet(catalog.read(), published_path)
    joined = published.join(
        original.select("product_id", F.lit(True).alias("was_listed")),
        "product_id",
        "left",
    )
    action = (
        F.when(F.isnull("file_path"), "kept")
        .when(F.col("was_listed"), "updated")
        .otherwise("inserted")
    )
    return joined.select(*PRODUCTS.names, action.alias("action"))
