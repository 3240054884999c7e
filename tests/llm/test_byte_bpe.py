"""Tests that byte-pair encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import os
import random
import string

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.support import documents, read_texts, table, with_conflicting_columns
from tests.support.tables import assert_rows, session_settings
from tillroll.llm.byte_bpe import MAX_BLOCK_BYTES, BytePairCode
from tillroll.llm.queries import token_round_trip

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
# Synthetic inputs that stress the pre-tokenization regex and the merge order.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's they're  I'LL\t\ttabs \n\n  trailing   ",
    "a" * 7 + " " + "ab" * 9 + " ===== ..... 0000000",
    "naïve café 你好，世界 Привет مرحبا 👩‍👩‍👧 é ½ Ⅷ",
    "\x00\x01\x1c\x1f\x7f\x85\xa0 　﻿ end\r\n",
    "<|endoftext|>",
    "z" * 5001,
    " " * 3000 + "x",
]


@pytest.fixture(scope="module")
def code():
    return BytePairCode.load()


def build_reference_encoder(tokenizer):
    return tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=dict(tokenizer.ranks),
        special_tokens={},
    )


@pytest.mark.parametrize(
    "rank_file", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, rank_file):
    tokenizer = BytePairCode.load(f"{os.environ['TOKENIZER_DIR']}/{rank_file}")
    rng = random.Random(1)
    tokens = [token.decode(errors="ignore") for token in tokenizer.ranks]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(tokens, k=200)) for _ in range(300)]
    texts.append("".join(rng.choices(string.ascii_lowercase, k=4000)))
    with session_settings(spark, {MAX_BLOCK_BYTES.setting: "20000"}):
        encoded = tokenizer.encode(documents(spark, texts)).withColumn(
            "decoded", tokenizer.decode(F.col("token_ids"))
        )
        expected = zip(
            range(len(texts)),
            build_reference_encoder(tokenizer).encode_ordinary_batch(texts),
            map(str.encode, texts),
        )
        assert_rows(encoded, expected)


def test_encodes_every_row_including_nulls_duplicates_and_long_texts(spark, code):
    rows = [(None, "one"), (1, None), (2, "two"), (2, "two"), (2, "three")]
    rows += [(3, "long text " * 200_000), (4, "a" * 10**5)]
    encoded = code.encode(with_conflicting_columns(table(spark, "documents", rows)))
    assert_rows(
        encoded,
        [
            (doc_id, build_reference_encoder(code).encode_ordinary(text or ""))
            for doc_id, text in rows
        ],
    )


def test_handles_empty_and_null_only_input(spark, code):
    assert code.encode(documents(spark, [])).count() == 0
    assert_rows(code.encode(documents(spark, [None])), [(0, [])])


def test_rejects_unknown_token_ids_and_invalid_vocabularies(spark):
    with pytest.raises(Exception, match="Unknown token id 256"):
        spark.range(1).select(
            BytePairCode(BYTE_RANKS).decode(F.lit([97, 256]))
        ).collect()
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        BytePairCode({b"a": 0})
    with pytest.raises(ValueError, match="no merge of two pieces"):
        BytePairCode({**BYTE_RANKS, b"abc": 256, b"ab": 257})


def test_round_trip_query_matches_reference_digests_on_sample_data(
    spark, sample_dir, code
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_texts(sample_dir)
    ids = dict(
        zip(
            texts,
            build_reference_encoder(code).encode_ordinary_batch(list(texts.values())),
        )
    )
    expected = [
        (
            key,
            len(ids[key]),
            sha256_hex(",".join(map(str, ids[key]))),
            sha256_hex(texts[key]),
        )
        for key in texts
    ]
    assert_rows(token_round_trip(spark, sample_dir), expected)
