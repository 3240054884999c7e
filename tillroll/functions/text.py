"""String expressions for IDs, labels and file names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName, as_column

UNKNOWN = "Unknown"


def zero_pad_id(identifier: ColumnOrName, width: int = 10) -> Column:
    """Zero-pad an ID to exactly ``width`` characters, as in photo file names. Longer IDs are truncated."""
    return F.lpad(as_column(identifier).cast("string"), width, "0")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null, since CSV cannot distinguish them from missing values."""
    return F.nullif(as_column(text), F.lit(""))


def null_to_unknown(text: ColumnOrName) -> Column:
    """Replace null with ``Unknown``."""
    return F.coalesce(text, F.lit(UNKNOWN))


def normalize_label(label: ColumnOrName) -> Column:
    """Uppercase a label and trim leading and trailing spaces. Tabs are preserved."""
    return F.upper(F.trim(label))


def map_categories(
    label: ColumnOrName, codes: Mapping[str, int], default: int
) -> Column:
    """Map a label to its integer code, using ``default`` for null and for labels not in ``codes``."""
    label = as_column(label)
    return F.coalesce(
        *(F.when(label == name, code) for name, code in codes.items()), F.lit(default)
    )


def path_basename(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def strip_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Remove one trailing ``suffix``, if present. Matching is case-sensitive."""
    text = as_column(text)
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)
