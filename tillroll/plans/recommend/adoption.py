"""Load an externally trained recommender and compare it with a retrained model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.evaluation import score_ranks, with_ranks
from tillroll.operators.factorization import DEFAULT_SETTINGS, ITEM, USER, AlsSettings
from tillroll.operators.recommender import Recommender
from tillroll.plans.recommend import NUM_RECOMMENDATIONS
from tillroll.plans.recommend.datasets import RatingSets
from tillroll.plans.recommend.training import MODEL
from tillroll.registry import job
from tillroll.workspace import map_concurrently, materialize, resolve_output_folder

log = logging.getLogger(__name__)

SUPPLIED_MODEL = "supplied_model"


@job
def adopt_supplied_recommender(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    training_dir: str | None = None,
    validation_dir: str | None = None,
    k: int = NUM_RECOMMENDATIONS,
    settings: AlsSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a new model on a supplied model's datasets and evaluate both models for each returning user.

    The training and validation sets are plain Parquet with ``user_id_int`` and ``item_id_int``, and the model must have
    been saved by Spark ML or this library. Each of the three paths defaults to its standard location in ``input_dir``.
    The retrained model is saved with the same IDs.
    """
    datasets = RatingSets.load(spark, input_dir, training_dir, validation_dir)
    training = datasets.training
    validation = datasets.validation
    models = {
        "supplied": Recommender.load(
            spark, model_dir or f"{input_dir}/{SUPPLIED_MODEL}"
        ).renumbered(datasets.maps)
    }
    log.info(
        "Training on %d purchases and validating on %d",
        training.count(),
        validation.count(),
    )
    models["retrained"] = Recommender.fit(
        training,
        datasets.maps,
        settings,
        f"{resolve_output_folder(spark, output_dir)}/{MODEL}",
    )

    ground_truth = validation.select(USER, ITEM).distinct()
    ground_truth = materialize(
        ground_truth.join(models["retrained"].vectors(USER), USER, "left_semi")
    )

    def evaluate_model(name: str) -> DataFrame:
        recommendations = materialize(
            models[name].recommend(USER, ITEM, k, among=ground_truth, as_lists=True)
        )
        metrics = score_ranks(
            with_ranks(ground_truth, recommendations, USER, ITEM),
            [USER, "recommended"],
            k,
        )
        user_scores = materialize(
            metrics.select(USER, "recommended", "ap").toDF(USER, name, f"{name}_ap")
        )
        log.info(
            "Mean average precision of the %s model: %s",
            name,
            user_scores.agg(F.avg(f"{name}_ap")).first()[0],
        )
        return user_scores

    supplied_scores, retrained_scores = map_concurrently(spark, evaluate_model, models)
    return supplied_scores.join(retrained_scores, USER).select(
        USER, *models, *(f"{name}_ap" for name in models)
    )
