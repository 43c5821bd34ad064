"""A voting ensemble with equally weighted members."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.functions.frames import union_by_name
from touchline.models.base import Classifier, Model
from touchline.models.examples import Examples
from touchline.operators.votes import aggregate_votes
from touchline.workspace import materialize, run_concurrently


def fit_ensemble_members(
    examples: Examples, classifiers: Mapping[str, Classifier]
) -> dict[str, Model]:
    """Fit every classifier on all examples."""
    fit_tasks = (
        partial(classifier.fit, examples) for classifier in classifiers.values()
    )
    return dict(
        zip(classifiers, run_concurrently(examples.rows.sparkSession, fit_tasks))
    )


def score_ensemble_members(
    models: Mapping[str, Model], df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one ``score`` per input row and ``model``."""
    materialized_df = materialize(df)

    def score_model(name: str) -> DataFrame:
        # Materialize each model's scores separately, so a task loads only the model it applies.
        scores = materialize(models[name].score(materialized_df, keys))
        return scores.select(*keys, lit(name).alias("model"), "score")

    return union_by_name(
        run_concurrently(
            df.sparkSession, (partial(score_model, name) for name in models)
        )
    )


def vote(models: Mapping[str, Model], df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ensemble's hard and soft vote for each row."""
    return aggregate_votes(score_ensemble_members(models, df, keys), keys)
