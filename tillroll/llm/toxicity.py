"""A fastText-style bag-of-subwords toxicity classifier, based on Joulin, Grave, Bojanowski and Mikolov (2017).

Each text is represented by the mean of its character n-gram embeddings and classified by a linear softmax layer. The
embeddings and classifier are trained jointly. Misspelled and out-of-vocabulary words share most of their n-grams, and
therefore most of their embeddings, with known words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import ColumnOrName
from tillroll.llm.blocks import get_list_lengths, lengths_to_offsets, flatten_lists
from tillroll.llm.corpus import materialize_with_shuffle_cleanup, select_texts
from tillroll.llm.subwords import BUCKET_BITS, SubwordBags
from tillroll.operators.arrays import Batches
from tillroll.operators.ordering import dedupe_by_key
from tillroll.sources import storage
from tillroll.workspace import repartition_across_cores

DEFAULT_THRESHOLD = 0.7
# Pad every bag with this many zero-vector subwords so that a spurious match cannot dominate a very short text's score.
SMOOTHING_SUBWORDS = 1000


@dataclass(frozen=True)
class Training:
    """Training hyperparameters and the limits that bound memory use.

    At most ``max_examples`` labelled documents are sampled by id hash. A subword gets an embedding if it is more
    frequent in toxic documents and its G-statistic is at least ``min_evidence``. All other subwords keep the zero
    vector, which prevents overfitting to the many benign words. Examples are stored as sparse rows, using eight bytes
    per distinct subword that has an embedding.
    """

    max_examples: int = 10_000
    min_evidence: float = 8.0
    n_dimensions: int = 8
    n_epochs: int = 300
    learning_rate: float = 0.1
    weight_decay: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: row ``lengths`` plus the concatenated ``columns`` and ``values`` of the nonzeros."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_columns: int

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``vector``."""
        sums = np.zeros(len(self.lengths))
        is_nonempty = self.lengths > 0
        offsets = np.cumsum(self.lengths) - self.lengths
        sums[is_nonempty] = np.add.reduceat(
            vector[self.columns] * self.values, offsets[is_nonempty]
        )
        return sums

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by ``vector``."""
        return np.bincount(
            self.columns, np.repeat(vector, self.lengths) * self.values, self.n_columns
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for the subword ``buckets``, plus the two-class softmax ``weights`` and ``bias``."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, config: Training = Training()
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Other labels and null ids are ignored. An id with conflicting labels is treated as toxic. Examples are
        deduplicated by id and by text, including most near-duplicates. With no examples, every text scores 0.5.
        """
        examples = _select_training_examples(docs, labels, config.max_examples)
        buckets = _select_predictive_buckets(examples, config)
        features, is_toxic = _build_feature_matrix(examples, buckets)
        return cls(buckets, *fit_classifier_parameters(features, is_toxic, config))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic. Null and empty texts are scored as having no known subwords."""
        # The classifier is linear, so each embedding can be reduced to its logit contribution before averaging.
        buckets = self.buckets
        subword_logits = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        bias = self.bias[1] - self.bias[0]

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            lookup = np.zeros(1 << BUCKET_BITS, np.float32)
            lookup[buckets] = subword_logits
            means = [
                bags.sums(lookup[bags.buckets]) / _smoothed_bag_sizes(bags)
                for bags in SubwordBags.in_steps(texts)
            ]
            margins = np.concatenate([np.empty(0), *means]) + bias
            return pa.array((1 + np.tanh(margins / 2)) / 2)

        return toxicity(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file."""
        storage.write_json(
            spark, {name: values.tolist() for name, values in vars(self).items()}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        saved = storage.read_json(spark, path)
        vectors = np.reshape(saved["vectors"], (-1, len(saved["weights"])))
        return cls(
            np.array(saved["buckets"], np.int64),
            vectors,
            np.array(saved["weights"]),
            np.array(saved["bias"]),
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. A row's score depends only on its text."""
    return docs.filter(model.score("text") < threshold)


def fit_classifier_parameters(
    features: SparseRows, is_toxic: np.ndarray, config: Training
) -> list[np.ndarray]:
    """Fit the embedding vectors, weights and bias by minimising cross-entropy with full-batch Adam.

    ``features`` has one row per example, containing the relative frequency of each subword in its bag.
    """
    rng = np.random.default_rng(config.seed)
    # Relative frequencies are tiny, so scale them to a median of 1 for training and then fold the scale into the vectors.
    scale = 1 / float(np.median(features.values)) if len(features.values) else 1.0
    # A two-class softmax depends only on the logit difference, and the two classes' errors are equal and opposite.
    signs = np.array([-1.0, 1.0])
    vectors = rng.normal(0, 0.01, (features.n_columns, config.n_dimensions))
    weights = rng.normal(0, 0.1, (config.n_dimensions, 2))
    bias = np.zeros(2)
    parameters = [vectors, weights, bias]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for epoch in range(1, config.n_epochs + 1):
        weight_diff = weights @ signs
        margins = scale * features.times(vectors @ weight_diff) + bias @ signs
        errors = (1 + np.tanh(margins / 2)) / 2 - is_toxic
        subword_errors = scale * features.transposed_times(errors)
        gradients = [
            np.outer(subword_errors, weight_diff) + config.weight_decay * vectors,
            np.outer(subword_errors @ vectors, signs) + config.weight_decay * weights,
            errors.sum() * signs,
        ]
        learning_rate = config.learning_rate * (1 - (epoch - 1) / config.n_epochs)
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= (
                learning_rate
                * (m / (1 - 0.9**epoch))
                / (np.sqrt(v / (1 - 0.99**epoch)) + 1e-8)
            )
    return [vectors * scale, weights, bias]


def _smoothed_bag_sizes(bags: SubwordBags) -> np.ndarray:
    return bags.sums(None) + SMOOTHING_SUBWORDS


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` deduplicated rows with columns ``doc_id``, ``text`` and ``toxic``."""
    labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = dedupe_by_key(
        select_texts(docs).join(F.broadcast(sampled_labels), "doc_id"),
        ["doc_id"],
        ["text"],
    )
    # Deduplicate on the MinHash of five-word shingles, which near-duplicates usually share. Otherwise every word in a
    # large cluster of near-duplicates would appear predictive.
    shingles = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)(?=(\S++(?:\s++\S++){4}))"), 1
    )
    minhash = F.coalesce(
        F.array_min(F.transform(shingles, lambda shingle: F.xxhash64(shingle))),
        F.xxhash64("text"),
    )
    deduped = dedupe_by_key(
        examples.withColumn("sketch", minhash), ["toxic", "sketch"], ["doc_id"]
    )
    return repartition_across_cores(
        materialize_with_shuffle_cleanup(deduped.drop("sketch"))
    )


def _select_predictive_buckets(examples: DataFrame, config: Training) -> np.ndarray:
    """Use a G-test to select the subword buckets that are significantly more frequent in toxic examples."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        doc_counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for bags in SubwordBags.in_steps(batch["text"]):
                text_indices, buckets, _ = bags.counts()
                np.add.at(
                    doc_counts.ravel(),
                    labels[text_indices] << BUCKET_BITS | buckets,
                    np.int32(1),
                )
                labels = labels[bags.n_texts :]
        seen = np.flatnonzero(doc_counts.any(axis=0))
        yield pa.record_batch(
            {"bucket": seen, "clean": doc_counts[0, seen], "toxic": doc_counts[1, seen]}
        )

    def log_likelihood(clean: Column, toxic: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (clean + toxic))).otherwise(0.0)
            for count in (clean, toxic)
        )

    n_clean, n_toxic = map(
        F.lit, examples.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    clean, toxic = F.sum("clean"), F.sum("toxic")
    split_log_likelihood = log_likelihood(clean, toxic) + log_likelihood(
        n_clean - clean, n_toxic - toxic
    )
    g_stat = F.when(
        toxic * n_clean > clean * n_toxic,
        2 * (split_log_likelihood - log_likelihood(n_clean, n_toxic)),
    )
    counts = examples.mapInArrow(
        count_doc_frequencies, "bucket long, clean int, toxic int"
    )
    predictive = (
        counts.groupBy("bucket")
        .agg(g_stat.alias("evidence"))
        .filter(F.col("evidence") >= config.min_evidence)
    )
    return np.sort(predictive.select("bucket").toArrow()["bucket"])


def _build_feature_matrix(
    examples: DataFrame, buckets: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return the smoothed relative frequencies of ``buckets`` per example and the labels, ordered by ``doc_id``."""

    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            rows = batch.select(["doc_id", "toxic"])
            for bags in SubwordBags.in_steps(batch["text"]):
                text_indices, bucket_ids, counts = bags.counts(
                    np.isin(bags.buckets, buckets)
                )
                offsets = lengths_to_offsets(
                    np.bincount(text_indices, minlength=bags.n_texts)
                )
                columns = pa.ListArray.from_arrays(
                    offsets, np.searchsorted(buckets, bucket_ids).astype(np.int32)
                )
                freqs = pa.ListArray.from_arrays(
                    offsets,
                    (counts / _smoothed_bag_sizes(bags)[text_indices]).astype(
                        np.float32
                    ),
                )
                yield rows.slice(0, bags.n_texts).append_column(
                    "columns", columns
                ).append_column("shares", freqs)
                rows = rows.slice(bags.n_texts)

    id_type = examples.schema["doc_id"].dataType.simpleString()
    features = examples.mapInArrow(
        featurize,
        f"doc_id {id_type}, toxic int, columns array<int>, shares array<float>",
    )
    table = features.toArrow().sort_by("doc_id")
    columns, freqs = table["columns"], table["shares"]
    matrix = SparseRows(
        get_list_lengths(columns),
        flatten_lists(columns),
        flatten_lists(freqs),
        len(buckets),
    )
    return matrix, table["toxic"].to_numpy()
