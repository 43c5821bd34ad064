"""Base classes for classifiers and fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.functions.frames import union_by_name
from touchline.models.examples import Examples, Preparation, Split


class Model(ABC):
    """A fitted classifier and its feature preprocessing."""

    preparation: Preparation

    @abstractmethod
    def score(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each row's identifying ``keys`` and its class 1 probability as ``score``."""

    @abstractmethod
    def write_parts(self, spark: SparkSession, path: str) -> dict:
        """Write large artifacts to the new directory ``path``; return the rest as JSON values."""

    @classmethod
    @abstractmethod
    def read_parts(
        cls, spark: SparkSession, path: str, preparation: Preparation, metadata: dict
    ) -> "Model":
        """Load a model saved by ``write_parts``."""


class Classifier(ABC):
    """A learning algorithm and its hyperparameters.

    All cross-validation splits are passed in together so they can share passes over the data.
    """

    def fit(self, examples: Examples) -> Model:
        """Fit a model on all examples."""
        split = examples.whole()
        if not self.can_learn(split):
            return ConstantModel.of(split)
        return self.fit_split(examples, split)

    def held_out_scores(
        self, examples: Examples, splits: Sequence[Split] | None = None
    ) -> DataFrame:
        """Score each split's held-out rows. By default, every fold is held out once."""
        splits = examples.splits() if splits is None else splits
        trainable_splits = [split for split in splits if self.can_learn(split)]
        score_dfs = (
            [self.score_splits(examples, trainable_splits)] if trainable_splits else []
        )
        for split in splits:
            if not self.can_learn(split):
                held_out_df = examples.rows.filter(col("fold") == split.fold)
                score_dfs.append(
                    ConstantModel.of(split).score(held_out_df, examples.identity)
                )
        if score_dfs:
            return union_by_name(score_dfs)
        return ConstantModel.of(examples.whole()).score(
            examples.rows.limit(0), examples.identity
        )

    def can_learn(self, split: Split) -> bool:
        """Return whether the split's training data contains both classes."""
        return 0 < split.positives < split.examples

    @abstractmethod
    def fit_split(self, examples: Examples, split: Split) -> Model:
        """Fit a model on a split that contains both classes."""

    @abstractmethod
    def score_splits(self, examples: Examples, splits: Sequence[Split]) -> DataFrame:
        """Fit on each split and score its held-out fold. Every split must contain both classes."""


@dataclass(frozen=True)
class ConstantModel(Model):
    """Fallback model that predicts the only training class, or null if there were no examples."""

    preparation: Preparation
    chance: float | None

    @classmethod
    def of(cls, split: Split) -> "ConstantModel":
        """Create a model that always predicts the split's fraction of class 1 examples."""
        return cls(
            split.preparation,
            split.positives / split.examples if split.examples else None,
        )

    def score(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.select(*keys, lit(self.chance).cast("double").alias("score"))

    def write_parts(self, spark: SparkSession, path: str) -> dict:
        return {"chance": self.chance}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, path: str, preparation: Preparation, metadata: dict
    ) -> "ConstantModel":
        return cls(preparation, metadata["chance"])
