"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.tables import assert_rows
from tillroll.llm.expressions import WORD_PATTERN
from tillroll.sources.storage import create_small_df

COLUMNS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document spans kept redacted identity first size score rank count block words token origin draw target "
    "n_copies signatures fingerprint shared unit place section turns cell part group _rank"
).split()


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame with the named table's schema. Short rows are padded with nulls."""
    return create_small_df(spark, rows, COLUMNS[name]).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write corpus tables as Parquet files and return the directory path."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(COLUMNS[name]))
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_texts(corpus_dir: str) -> dict[int, str]:
    """Return the corpus texts keyed by document ID, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


def assert_matches_sql(df: DataFrame, corpus_dir: str, sql: str) -> None:
    """Assert that ``df`` matches a DuckDB query over ``documents``, comparing only the query's output columns."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE TABLE documents AS FROM '{corpus_dir}/documents.parquet'"
    )
    expected = connection.sql(sql)
    assert_rows(df.select(*expected.columns), expected.fetchall())


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan of ``df`` runs no Python code on the executors."""
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Sample words with replacement from a vocabulary of the given size."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def generate_near_duplicates(
    rng: random.Random, words: list[str], n_copies: int, max_edits: int
) -> list[list[str]]:
    """Return ``words`` and its variants, each within ``max_edits`` word-level edits of an earlier list."""
    variants = [words]
    for _ in range(n_copies - 1):
        variant = list(rng.choice(variants))
        for _ in range(rng.randint(0, max_edits)):
            index = rng.randrange(len(variant) + 1)
            variant[index : index + rng.randint(0, 1)] = random_words(
                rng, rng.randint(0, 1), 20
            )
        variants.append(variant)
    return variants


def shingles(text: str | None, n_words: int) -> set[tuple[str, ...]]:
    """Compute the word shingles of a text (reference implementation)."""
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_similar_pairs(
    sets: Mapping[int, set[Hashable]], similarity: float
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every pair of non-empty sets that meets the ``similarity`` threshold."""
    threshold, pairs = Fraction(str(similarity)), {}
    for a, b in combinations(sorted(sets), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (
            union_size := len(sets[a]) + len(sets[b]) - overlap
        ):
            pairs[a, b] = overlap / union_size
    return pairs


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
