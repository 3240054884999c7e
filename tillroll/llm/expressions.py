"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def large_literal(value: object, data_type: str) -> Column:
    """Build a large literal, passed to Spark as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def count_words(text: ColumnOrName) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def sha256(value: ColumnOrName) -> Column:
    """Return the lowercase SHA-256 hex digest of a binary value or UTF-8 string."""
    return F.sha2(value, 256)


def text_key(text: ColumnOrName) -> Column:
    """Hash text to a 16-byte join key. Null and the empty string produce the same key."""
    return F.unhex(F.substring(sha256(null_to_empty(text)), 1, 32))


def nulls_last_key(value: ColumnOrName, *tiebreakers: ColumnOrName) -> Column:
    """Build a struct key that sorts by ``value`` (nulls last), then ``tiebreakers``, and has null-safe equality."""
    return F.struct(F.isnull(value).alias("is_null"), value, *tiebreakers)
