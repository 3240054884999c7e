"""Corpus preprocessing pipeline: filter toxic text, drop near-duplicates, redact secrets, mix sources, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Its output is materialized
as Parquet on shared storage, so executor loss does not recompute completed stages. All stages but the last preserve
their input columns. Null and empty texts are treated as clean documents, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import cli
from tillroll.llm.byte_bpe import BytePairCode
from tillroll.llm.corpus import read_corpus_table, materialize_with_shuffle_cleanup
from tillroll.llm.jaccard_join import drop_near_duplicates
from tillroll.llm.queries import CORPUS_MIX, read_training_labels
from tillroll.llm.secret_scan import redact_secrets
from tillroll.llm.toxicity import ToxicityModel, drop_toxic
from tillroll.workspace import set_default_arrow_batch_size, release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus's labelled documents and drop the rows it classifies as toxic."""
    model = ToxicityModel.fit(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return drop_toxic(docs, model)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, n_words=5, similarity=0.8)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` if present. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Upsampled rows repeat up to three times with the same ID."""
    return CORPUS_MIX.apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, returning ``doc_id``, ``token_ids`` and ``n_tokens`` for each input row."""
    set_default_arrow_batch_size(spark)
    return (
        BytePairCode.load()
        .encode(docs)
        .withColumn("n_tokens", F.size("token_ids").cast("bigint"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_shuffle_cleanup(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def prepare_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean, mix and tokenize the corpus documents."""
    return run(spark, input_dir)


if __name__ == "__main__":
    sys.exit(
        cli.main(
            parser=cli.build_parser("corpus_pipeline.py", __doc__, [prepare_corpus])
        )
    )
