"""Tests for column expressions on edge-case values."""

import csv
import io
import math
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import parsing, text, vectors
from tillroll.sources.storage import create_small_df


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('ab ,"\\\r\né', max_size=6), min_size=2, max_size=5),
        min_size=10,
        max_size=20,
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_parsing_round_trips_csv_writer_output(spark, records, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    parsed_col = F.transform(
        parsing.split_records("content"), lambda record: parsing.split_fields(record)
    )
    actual = (
        create_small_df(spark, [(buffer.getvalue(),)], "content string")
        .select(parsed_col)
        .first()[0]
    )
    assert actual == [[field or None for field in record] for record in records]


def test_vector_arithmetic(spark):
    vectors_df = create_small_df(
        spark, [([3.0, 4.0], [0.0, 0.0])], "a array<float>, zero array<double>"
    )
    result_df = vectors_df.select(
        vectors.dot("a", "a"),
        vectors.squared_distance("a", "zero"),
        vectors.unit_vector("a"),
        vectors.unit_vector("zero"),
    )
    assert result_df.first() == (25.0, 25.0, [0.6, 0.8], [0.0, 0.0])
