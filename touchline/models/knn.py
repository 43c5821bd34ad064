"""k-nearest-neighbours classifier. The fitted model is the table of training examples."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from touchline.models.base import Classifier, Model
from touchline.models.examples import (
    Examples,
    Preparation,
    Split,
    vector_layout,
    make_vector_preprocessor,
)
from touchline.operators.neighbours import EXACT, NeighbourSearch
from touchline.workspace import materialize


@dataclass(frozen=True, eq=False)
class NeighbourModel(Model):
    """Fitted kNN model. ``known`` holds the training keys, label and preprocessed ``vector``."""

    preparation: Preparation
    search: NeighbourSearch
    known: DataFrame
    centres: np.ndarray

    def neighbours(
        self, rows: DataFrame, keys: Sequence[str], exclusion_key: str | None = None
    ) -> DataFrame:
        """Find each row's nearest neighbours, excluding any that match it on ``exclusion_key``."""
        vector = self.preparation.vector().alias("vector")
        query_df = rows.select(lit(0).alias("space"), *keys, vector)
        train_keys = self.known.drop("space", "vector").columns
        return self.search.nearest(
            query_df, keys, self.known, train_keys, self.centres, exclusion_key
        )

    def score(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return _average_neighbour_labels(self.neighbours(rows, keys), keys)

    def write_parts(self, spark: SparkSession, folder: str) -> dict:
        self.known.write.parquet(f"{folder}/known")
        return {"search": asdict(self.search), "centres": self.centres.tolist()}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, preparation: Preparation, values: dict
    ) -> "NeighbourModel":
        search = NeighbourSearch(**values["search"])
        train_df = spark.read.parquet(f"{folder}/known")
        return cls(preparation, search, train_df, np.array(values["centres"]))


@dataclass(frozen=True)
class NearestNeighbours(Classifier):
    """Scores a row by the fraction of its nearest neighbours in the positive class."""

    search: NeighbourSearch = EXACT

    def fit_split(self, examples: Examples, split: Split) -> NeighbourModel:
        deduped, centres = self._index(examples, [split])
        train_df = (
            deduped.training_vectors([split])
            .withColumnRenamed("split", "space")
            .drop("fold")
        )
        return NeighbourModel(split.preparation, self.search, train_df, centres)

    def score_splits(self, examples: Examples, splits: Sequence[Split]) -> DataFrame:
        # Each split imputes nulls with its own means, so it needs a separate search space.
        deduped, centres = self._index(examples, splits)
        train_df = deduped.shared_training_vectors(splits).withColumnRenamed(
            "splits", "spaces"
        )
        query_df = examples.held_out_vectors(splits).withColumnRenamed("split", "space")
        train_keys = [*examples.keys, "label"]
        neighbours_df = self.search.nearest(
            query_df,
            examples.identity,
            train_df,
            train_keys,
            centres,
            prepare=make_vector_preprocessor(splits),
        )
        return _average_neighbour_labels(neighbours_df, examples.identity)

    def _index(
        self, examples: Examples, splits: Sequence[Split]
    ) -> tuple[Examples, np.ndarray]:
        dedup_cols = ["fold", *examples.features]
        df = materialize(
            self.search.drop_surplus_copies(examples.rows, dedup_cols, examples.keys[0])
        )
        deduped = replace(examples, rows=df)
        first_split_df = deduped.training_vectors(splits).filter(col("split") == 0)
        return deduped, self.search.centres(
            first_split_df, splits[0].examples, len(vector_layout(splits))
        )


def _average_neighbour_labels(
    neighbours_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return neighbours_df.groupBy(*keys).agg(avg("neighbour_label").alias("score"))
