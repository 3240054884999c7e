"""Schemas for the retail tables. All columns are nullable."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ORDER_LINES_SCHEMA = columns(
    order_id=BIGINT, product_id=BIGINT, add_to_cart_order=INT, reordered=INT
)

GROCERY_TABLES = {
    "grocery_orders": columns(
        order_id=BIGINT,
        user_id=BIGINT,
        eval_set=STRING,
        order_number=INT,
        order_dow=INT,
        order_hour_of_day=INT,
        days_since_prior_order=DOUBLE,
    ),
    "order_products_prior": ORDER_LINES_SCHEMA,
    "order_products_train": ORDER_LINES_SCHEMA,
    "grocery_products": columns(
        product_id=BIGINT, product_name=STRING, aisle_id=BIGINT, department_id=BIGINT
    ),
    "grocery_aisles": columns(aisle_id=BIGINT, aisle=STRING),
    "grocery_departments": columns(department_id=BIGINT, department=STRING),
}

FASHION_TABLES = {
    "fashion_transactions": columns(
        t_dat=STRING, customer_id=STRING, article_id=BIGINT, price=DOUBLE
    ),
    "fashion_articles": columns(
        article_id=BIGINT,
        prod_name=STRING,
        product_type_name=STRING,
        product_group_name=STRING,
        colour_group_name=STRING,
        department_name=STRING,
        detail_desc=STRING,
    ),
    "fashion_customers": columns(
        customer_id=STRING,
        fn=DOUBLE,
        active=DOUBLE,
        club_member_status=STRING,
        fashion_news_frequency=STRING,
        age=DOUBLE,
    ),
}

# Tables with one row per file.
FILE_TABLES = {
    "article_images": columns(
        file_path=STRING, modified_at=TimestampNTZType(), content=BinaryType()
    ),
    "csv_deliveries": columns(
        file_path=STRING, delivered_at=TimestampNTZType(), content=STRING
    ),
}

IMAGE_NETWORKS_SCHEMA = columns(
    network_id=BIGINT, network_name=STRING, content=BinaryType()
)

TABLES = (
    GROCERY_TABLES
    | FASHION_TABLES
    | FILE_TABLES
    | {"image_networks": IMAGE_NETWORKS_SCHEMA}
)

# Catalogue tables, whose text may contain line breaks. Other CSVs have one record per line unless declared multiline.
FREE_TEXT_TABLES = {
    "grocery_products",
    "grocery_aisles",
    "grocery_departments",
    "fashion_articles",
}

CLEAN_TRANSACTIONS_SCHEMA = columns(
    t_dat_date=DateType(), customer_id=STRING, article_id=STRING, price=DOUBLE
)
