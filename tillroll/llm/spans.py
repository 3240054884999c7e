"""Helpers for joining character spans to documents and replacing the text they cover."""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.expressions import nulls_last_key, null_to_empty

DOCUMENT_KEY_SCHEMA = "document struct<is_null boolean, doc_id long, checksum long>"


def document_key() -> Column:
    """Build a document key that sorts by ``doc_id``, nulls last. A checksum distinguishes texts that share an id."""
    checksum = F.crc32(null_to_empty("text")).alias("checksum")
    return nulls_last_key(
        F.col("doc_id").cast("bigint").alias("doc_id"), checksum
    ).alias("document")


def with_spans(
    docs: DataFrame, spans: DataFrame, passthrough_cols: str = "*"
) -> DataFrame:
    """Return each row's ``passthrough_cols`` as a ``row`` struct, with its document's sorted ``spans`` or null."""
    span_cols = [name for name in spans.columns if name != "document"]
    spans_by_doc = spans.groupBy("document").agg(
        F.sort_array(F.collect_set(F.struct(*span_cols))).alias("spans")
    )
    keyed_docs = docs.select(document_key(), F.struct(passthrough_cols).alias("row"))
    return keyed_docs.join(spans_by_doc, "document", "left").drop("document")


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each range of ``text`` covered by ``spans`` with ``replacement``. Null ``spans`` leave it unchanged.

    Spans are structs with a ``start`` and an exclusive ``end`` in code points. They must be sorted and may overlap.
    """

    def replace_in_text(original: str, sorted_spans: Iterable[dict]) -> str:
        segments, prev_end = [], -1
        for span in sorted_spans:
            if span["start"] > prev_end:
                segments.append(original[max(prev_end, 0) : span["start"]])
            prev_end = max(prev_end, span["end"])
        return replacement.join([*segments, original[max(prev_end, 0) :]])

    @F.arrow_udf("string")
    def replace_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        has_spans = span_lists.is_valid()
        replaced = map(
            replace_in_text,
            texts.filter(has_spans).to_pylist(),
            span_lists.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(replaced, texts.type))

    return replace_spans_udf(text, spans)
