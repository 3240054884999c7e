"""Parse strings into typed values. Invalid values become null instead of failing the job, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from tillroll.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"^[+-]?\d+\z"
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"(?![^,\r\n])|[^,\r\n]*+)'


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format. A plain cast would also accept ``2024-5-7`` or ``2024``."""
    text = as_column(text)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_field(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a CSV field as an integer, decimal or string, without trimming, rounding or wrapping on overflow."""
    text = as_column(text)
    if isinstance(data_type, StringType):
        return text
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def split_records(csv_text: ColumnOrName) -> Column:
    """Split CSV text into records, skipping blank lines and preserving line breaks inside quoted fields."""
    return F.regexp_extract_all(
        csv_text, F.lit(rf"(?=[^\r\n]){CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+"), 0
    )


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into any number of fields and unquote them. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        return F.nullif(F.when(is_quoted, unquoted).otherwise(field), F.lit(""))

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({CSV_FIELD_PATTERN})"), 1
    )
    return F.transform(fields, unquote)
