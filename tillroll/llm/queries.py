"""Queries over a corpus directory with the tables ``documents``, ``labels``, ``conversations`` and ``embeddings``."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import BytePairCode
from tillroll.llm.chat_windows import format_windows
from tillroll.llm.corpus import read_corpus_table
from tillroll.llm.expressions import sha256
from tillroll.llm.jaccard_join import group_near_duplicates
from tillroll.llm.mixing import MixSettings, round_robin_weights
from tillroll.llm.projected_search import nearest_by_inner_product
from tillroll.llm.pseudonyms import pseudonymize
from tillroll.llm.sentence_dedup import remove_repeated_spans
from tillroll.llm.spot_signatures import match_fingerprints
from tillroll.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel
from tillroll.workspace import set_default_arrow_batch_size

log = logging.getLogger(__name__)

# A data mix the same size as the corpus, with source weights 1, 2 and 3 assigned round-robin.
CORPUS_MIX = MixSettings(round_robin_weights([1, 2, 3]))
PSEUDONYM_KEY_SETTING = "spark.tillroll.pseudonymSecret"
# For demos only: this key is public, so anyone can reverse pseudonyms generated with it.
DEMO_PSEUDONYM_KEY = "public trial key"


def document_fingerprints(
    spark: SparkSession, input_dir: str, similarity: float = 0.8
) -> DataFrame:
    """Fingerprint every document, and group those whose fingerprints match."""
    return match_fingerprints(
        read_corpus_table(spark, input_dir, "documents"), similarity
    )


def near_copy_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents by their four-word shingles, with a Jaccard threshold of 0.85."""
    return group_near_duplicates(
        read_corpus_table(spark, input_dir, "documents"), n_words=4, similarity=0.85
    )


def pseudonymized_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the PII in every text with pseudonyms, using the key in ``spark.tillroll.pseudonymSecret``."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_PSEUDONYM_KEY)
    if key == DEMO_PSEUDONYM_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymized = pseudonymize(docs, key)
    n_replaced = F.size("replaced").cast("bigint")
    kinds = F.array_join("replaced.kind", ",")
    return pseudonymized.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), kinds.alias("kinds")
    )


def token_round_trip(
    spark: SparkSession, input_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every text, returning digests of the token ids and decoded bytes for verification."""
    set_default_arrow_batch_size(spark)
    tokenizer = BytePairCode.load(rank_file)
    return tokenizer.encode(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256(tokenizer.decode(F.col("token_ids"))).alias("decoded_sha256"),
    )


def chat_training_windows(
    spark: SparkSession, input_dir: str, budget: int = 512, history: int = 2
) -> DataFrame:
    """Format every conversation as windows of at most ``budget`` tokens, with the spans to train on."""
    return format_windows(
        read_corpus_table(spark, input_dir, "conversations"), budget, history
    )


def documents_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from every text the passages that occur earlier in the corpus."""
    return remove_repeated_spans(
        read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words that ``CORPUS_MIX`` samples from each document (``taken``), including repeats."""
    plan = CORPUS_MIX.plan(read_corpus_table(spark, input_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "n_copies",
    )


def nearest_embeddings(
    spark: SparkSession, input_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbors by inner product for each vector whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    return nearest_by_inner_product(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the labels of the ``held_out`` third."""
    docs = read_corpus_table(spark, input_dir, "documents")
    model = ToxicityModel.fit(docs, read_training_labels(spark, input_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the rows of ``labels`` that are not held out for evaluation."""
    return read_corpus_table(spark, input_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
