"""L2-regularised logistic regression using Newton's method.

Each pass over the data aggregates the loss, gradient and Hessian for all splits at once, and
convergence takes about eight passes. MLlib would need more passes, run separately for each split.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit

from touchline.functions.batches import column_to_numpy, sum_over_batches
from touchline.functions.columns import array_sql, double_sql, sum_sql
from touchline.models.base import Classifier, Model
from touchline.models.examples import (
    Examples,
    FeatureTransform,
    Preparation,
    Split,
    by_split_sql,
    vector_layout,
)


@dataclass(frozen=True)
class LogisticModel(Model):
    """``weights`` are log odds per unit of preprocessed feature; ``objective`` is the final loss."""

    preparation: Preparation
    intercept: float
    weights: Sequence[float]
    objective: float

    @property
    def log_odds_at_mean(self) -> float:
        """The log odds of a row that has every feature at its training mean."""
        return float(self.intercept + self.preparation.means() @ self.weights)

    def odds_factors(self) -> Column:
        """Return each feature's preprocessed ``value`` and ``odds_factor`` relative to its mean."""

        def odds_factor_sql(
            feature: FeatureTransform, mean: float, weight: float
        ) -> str:
            factor = f"exp({double_sql(weight)} * ({feature.sql} - {double_sql(mean)}))"
            return f"struct('{feature.name}' feature, {feature.sql} value, {factor} odds_factor)"

        terms = self.preparation.features, self.preparation.means(), self.weights
        return expr(array_sql(map(odds_factor_sql, *terms)))

    def score(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.select(*keys, _predict_probability([self]).alias("score"))

    def write_parts(self, spark: SparkSession, folder: str) -> dict:
        return {
            "intercept": self.intercept,
            "weights": self.weights,
            "objective": self.objective,
        }

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, preparation: Preparation, values: dict
    ) -> "LogisticModel":
        return cls(preparation, **values)


@dataclass(frozen=True)
class Logistic(Classifier):
    """Minimises total log loss plus ``penalty`` / 2 times the sum of squared weights."""

    penalty: float = 1.0
    tolerance: float = 1e-10
    max_passes: int = 200

    def fit_split(self, examples: Examples, split: Split) -> LogisticModel:
        return self.fit_splits(examples, [split])[0]

    def score_splits(self, examples: Examples, splits: Sequence[Split]) -> DataFrame:
        folds = [split.fold for split in splits]
        held_out_df = examples.rows.filter(col("fold").isin(folds))
        split_idx = array_position(lit(folds), col("fold")) - 1
        score = _predict_probability(self.fit_splits(examples, splits)).alias("score")
        return held_out_df.withColumn("split", split_idx).select(
            *examples.identity, score
        )

    def fit_splits(
        self, examples: Examples, splits: Sequence[Split]
    ) -> list[LogisticModel]:
        """Fit one model per split, sharing each pass over the data."""
        input_df = examples.rows.select("fold", "label", *vector_layout(splits))
        optimizers = [_SplitOptimizer(self, split) for split in splits]
        for _ in range(self.max_passes):
            active = [optimizer for optimizer in optimizers if optimizer.model is None]
            if not active:
                return [optimizer.model for optimizer in optimizers]
            sizes = [optimizer.sums_size for optimizer in active]
            sums = sum_over_batches(input_df, partial(_measure_all, active), sizes)
            for optimizer, split_sums in zip(active, sums):
                optimizer.advance(split_sums)
        raise RuntimeError(
            f"logistic regression did not converge in {self.max_passes} passes"
        )


class _SplitOptimizer:
    """Newton solver for one split. Features are centred; the last term is the log odds at the mean."""

    def __init__(self, settings: Logistic, split: Split):
        self.settings = settings
        self.split = split
        self.means = split.preparation.means()
        prior = np.log(split.positives / (split.examples - split.positives))
        self.terms = np.append(np.zeros_like(self.means), prior)
        self.step = np.zeros_like(self.terms)
        self.sums_size = 1 + len(self.terms) + len(self.terms) ** 2
        self.lowest = np.inf
        self.model: LogisticModel | None = None

    def measure(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the log loss, gradient and Hessian of the batch's training rows as one vector."""
        train_batch = batch.filter(
            np.isin(column_to_numpy(batch, "fold"), self.split.training_folds)
        )
        inputs = np.ones((train_batch.num_rows, len(self.terms)), order="F")
        np.subtract(
            self.split.preparation.matrix(train_batch), self.means, out=inputs[:, :-1]
        )
        signs = 2.0 * column_to_numpy(train_batch, "label") - 1
        losses = np.logaddexp(0, -signs * (inputs @ self.terms))
        error_probs = -np.expm1(-losses)
        gradient = -(signs * error_probs) @ inputs
        inputs *= np.sqrt(error_probs * np.exp(-losses))[:, None]
        return np.concatenate([[losses.sum()], gradient, (inputs.T @ inputs).ravel()])

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using ``sums``, or backtrack half a step if the objective rose."""
        size = len(self.terms)
        penalties = np.append(np.full(size - 1, self.settings.penalty), 0)
        objective = sums[0] + penalties @ self.terms**2 / 2
        abs_tolerance = self.settings.tolerance * objective
        if objective > self.lowest + abs_tolerance:
            self.step /= 2
            self.terms -= self.step
            return
        gradient = sums[1 : 1 + size] + penalties * self.terms
        hessian = sums[1 + size :].reshape(size, size) + np.diag(penalties)
        self.step = -np.linalg.solve(hessian, gradient)
        self.terms += self.step
        self.lowest = objective
        expected_gain = -gradient @ self.step / 2
        if expected_gain <= abs_tolerance:
            weights = self.terms[:-1]
            intercept = float(self.terms[-1] - self.means @ weights)
            self.model = LogisticModel(
                self.split.preparation,
                intercept,
                weights.tolist(),
                float(objective - expected_gain),
            )


def _measure_all(
    descents: Sequence[_SplitOptimizer], batch: pa.RecordBatch
) -> list[np.ndarray]:
    return [optimizer.measure(batch) for optimizer in descents]


def _predict_probability(models: Sequence[LogisticModel]) -> Column:
    """Return P(class 1) as a native expression. With several models, ``split`` selects one."""
    model_params = [
        {
            f.name: (f.fill, f.centre, w / f.scale)
            for f, w in zip(m.preparation.features, m.weights)
        }
        for m in models
    ]
    terms = [by_split_sql([model.intercept for model in models])]
    for name in dict.fromkeys(name for params in model_params for name in params):
        feature_params = (params.get(name, (0, 0, 0)) for params in model_params)
        fill, centre, weight = map(by_split_sql, zip(*feature_params))
        terms.append(f"(coalesce(`{name}`, {fill}) - {centre}) * {weight}")
    return expr(f"1 / (1 + exp(-{sum_sql(terms)}))")
