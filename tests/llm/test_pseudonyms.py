"""Tests that pseudonyms are format-preserving, valid, deterministic and reversible. All PII is synthetic."""

import re
from datetime import datetime
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from tests.llm import support
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support.tables import assert_rows
from tillroll.llm import feistel
from tillroll.llm.pseudonyms import pseudonymize, depseudonymize
from tillroll.llm.queries import DEMO_PSEUDONYM_KEY, pseudonymized_documents

KEY = "made-up key"
PII_SAMPLES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "date": ["1984-02-29", "29.02.1984", "02/29/1984", "1900-01-01", "2099-12-31"],
    "ip": ["192.0.2.17", "0.0.0.0", "255.255.255.255"],
    "phone": [
        "+1 (202) 555-0143",
        "(202) 555-0143",
        "202-555-0143",
        "+49 30 901820",
        "+4930901820",
    ],
    "email": [
        "Jo.Doe42@mail.example.com",
        "jo.doe42@mail.example.com",
        "zoé_ß@example.org",
    ],
}
INVALID_PII_TEXT = (
    "4111111111111112, DE89370400440532013001, 666-45-6789, 123-00-6789, 2023-02-29, 13/13/2001, 256.1.1.1, 1.2.3.04, "
    "1.2.3.4.5, version 2.0.1, x4111111111111111, 12345678, me@home"
)


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall(r"\d", value)]
    if kind == "card":
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(digits))
            )
            % 10
            == 0
        )
    if kind == "iban":
        return (
            int(
                "".join(
                    str(int(char, 36)) for char in value[4:] + value[:4] if char != " "
                )
            )
            % 97
            == 1
        )
    if kind == "ssn":
        return not re.search(r"^(000|666|9)|-00-|-0000", value)
    if kind == "date":
        date_format = {"-": "%Y-%m-%d", ".": "%d.%m.%Y", "/": "%m/%d/%Y"}[
            re.search(r"\D", value)[0]
        ]
        return 1900 <= datetime.strptime(value, date_format).year <= 2099
    return kind != "ip" or IPv4Address(value) is not None


def shape(value):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in value
    )


@pytest.fixture(scope="module")
def pseudonyms(spark):
    values = [value for samples in PII_SAMPLES.values() for value in samples]
    result = pseudonymize(
        documents(spark, [f"See {value}, or «{value}»." for value in values]), KEY
    )
    support.assert_no_python_udfs(result)
    rows = result.orderBy("doc_id").collect()
    assert all(
        row.text == "See {0}, or «{0}».".format(row.replaced[0].pseudonym)
        for row in rows
    )
    return {value: row.replaced[0] for value, row in zip(values, rows)}


@pytest.mark.parametrize("kind", PII_SAMPLES)
def test_pseudonym_is_different_valid_value_with_same_format(pseudonyms, kind):
    for value in PII_SAMPLES[kind]:
        detected_kind, pseudonym = pseudonyms[value]
        assert (detected_kind, shape(pseudonym)) == (kind, shape(value))
        assert pseudonym != value and is_valid(kind, pseudonym)


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    def get_normalized_pseudonym(value):
        return re.sub(r"^\+1|\W", "", pseudonyms[value].pseudonym).lower()

    for kind, n_formats in {"card": 2, "iban": 2, "phone": 3, "email": 2}.items():
        assert (
            len(
                {
                    get_normalized_pseudonym(value)
                    for value in PII_SAMPLES[kind][:n_formats]
                }
            )
            == 1
        )
    year, month, day = pseudonyms["1984-02-29"].pseudonym.split("-")
    assert pseudonyms["29.02.1984"].pseudonym == f"{day}.{month}.{year}"
    assert pseudonyms["02/29/1984"].pseudonym == f"{month}/{day}/{year}"


def test_pseudonyms_depend_on_key_and_empty_key_is_rejected(spark, pseudonyms):
    card = PII_SAMPLES["card"][0]
    assert (
        pseudonymize(documents(spark, [card]), "another made-up key").first().text
        != pseudonyms[card].pseudonym
    )
    with pytest.raises(ValueError, match="secret key"):
        pseudonymize(documents(spark, []), "")


def test_feistel_network_is_invertible_permutation_of_domain(spark):
    digits = F.array(
        F.col("id") % 7, F.floor(F.col("id") / 7) % 10, F.floor(F.col("id") / 70)
    )
    radices, key = F.lit([7, 10, 3]), F.lit(KEY)
    permuted = spark.range(210).select(
        digits.alias("old"), feistel.permute(digits, radices, key).alias("new")
    )
    rows = permuted.withColumn(
        "back", feistel.permute(F.col("new"), radices, key, inverse=True)
    ).collect()
    assert sorted(row.new for row in rows) == sorted(row.old for row in rows)
    assert (
        all(row.back == row.old for row in rows)
        and sum(row.new == row.old for row in rows) < 8
    )


def test_edge_case_rows_and_invalid_pii_are_unchanged(spark):
    rows = [
        (None, INVALID_PII_TEXT),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "7" * 200_000),
        (4, "a." * 100_000),
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    result = pseudonymize(docs, KEY)
    assert result.columns == [*docs.columns, "replaced"]
    assert_rows(
        result.select("doc_id", "text", "row", "replaced"),
        [(*row, "row", []) for row in rows],
    )
    assert pseudonymize(documents(spark, []), KEY).count() == 0


def test_depseudonymize_restores_long_text(spark):
    text = "filler " * 100_000 + "; ".join(
        [
            *(value for samples in PII_SAMPLES.values() for value in samples),
            INVALID_PII_TEXT,
        ]
    )
    pseudonymized = pseudonymize(documents(spark, [text]), KEY).first()
    assert len(pseudonymized.replaced) == sum(map(len, PII_SAMPLES.values()))
    assert (
        depseudonymize(documents(spark, [pseudonymized.text]), KEY).first().text == text
    )


def test_replaces_all_pii_and_preserves_other_text_on_sample_data(spark, sample_dir):
    pii_pattern = r"[\w.]+@[\w.]+\.(?i:com)|\b\d{16}\b|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    texts = support.read_texts(sample_dir)
    rows = pseudonymized_documents(spark, sample_dir).collect()
    assert len(rows) == len(texts) and sum(row.n_replaced for row in rows) > 50
    for row in rows:
        matches = re.findall(pii_pattern, texts[row.doc_id])
        pii_values = [
            value for value in matches if not value.isdigit() or is_valid("card", value)
        ]
        assert not any(value in row.text for value in pii_values)
        assert row.n_replaced == len(pii_values) and (
            pii_values or row.text == texts[row.doc_id]
        )
    restored = depseudonymize(
        table(spark, "documents", [row[:2] for row in rows]), DEMO_PSEUDONYM_KEY
    )
    assert_rows(restored.select("doc_id", "text"), texts.items())
