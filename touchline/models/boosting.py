"""Gradient-boosted trees with log loss (Friedman, "Greedy Function Approximation", 2001).

Designed for long training runs: a grid search over 27,000 trees, evaluation after every tenth tree,
and resumable fits. MLlib's ``GBTClassifier`` launches a Spark job for every level of every tree and
cannot resume from saved trees. Here each combination of fold and hyperparameters is trained in a
single task on a bounded sample, and all rows are then scored on the executors.

Residuals and leaf values are rounded to a binary fixed-point grid, so their sums are exact in any
order. A run therefore produces the same trees regardless of partitioning or interruptions.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from touchline.functions.batches import (
    column_to_numpy,
    list_column_to_matrix,
    matrix_to_list_array,
)
from touchline.functions.frames import extend_schema
from touchline.models.base import Classifier, Model
from touchline.models.examples import (
    MAX_EXAMPLES,
    Examples,
    Preparation,
    Split,
    get_feature_indices,
)
from touchline.models.trees.bins import assign_bins, compute_bin_edges
from touchline.models.trees.growth import MAX_ROWS, grow_tree, round_to_grid
from touchline.models.trees.nodes import TREE_SCHEMA, Trees
from touchline.workspace import ensure_min_partitions

# Limit on the total node count of the models in one call, since they are copied to every task.
MAX_NODES = 4_000_000


@dataclass(frozen=True, eq=False)
class BoostedModel(Model):
    """Fitted ensemble whose log odds are ``base`` plus the sum of leaf values across ``trees``."""

    preparation: Preparation
    base: float
    trees: Trees

    def score(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = _sigmoid(
                    self.base + self.trees.total(self.preparation.matrix(batch))
                )
                yield batch.select(list(keys)).append_column("score", pa.array(scores))

        input_df = rows.select(*dict.fromkeys([*keys, *self.preparation.names]))
        return input_df.mapInArrow(
            score_batches, extend_schema(rows.select(*keys), "score double")
        )

    def write_parts(self, spark: SparkSession, folder: str) -> dict:
        self.trees.to_frame(spark).write.parquet(f"{folder}/trees")
        return {"base": self.base}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, preparation: Preparation, values: dict
    ) -> "BoostedModel":
        trees = Trees.from_frame(spark.read.parquet(f"{folder}/trees"))
        return cls(preparation, values["base"], trees)


@dataclass(frozen=True)
class Boosting(Classifier):
    """Gradient boosting classifier, trained on ``Examples.sample(max_examples)``.

    ``column_share`` is the fraction of features sampled per tree; ``l2`` regularises leaf values.
    """

    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    min_leaf: int = 1
    column_share: float = 1.0
    l2: float = 1.0
    bins: int = 255
    seed: int = 47
    max_examples: int = MAX_EXAMPLES

    def __post_init__(self):
        if not (
            0 < self.learning_rate <= 1 and 0 < self.column_share <= 1 and self.l2 > 0
        ):
            raise ValueError(
                "learning_rate and column_share lie in (0, 1], and l2 is positive"
            )
        if not (
            2 <= self.bins <= 256
            and self.min_leaf >= 1
            and self.max_examples <= MAX_ROWS
        ):
            raise ValueError(
                f"trees take 2 to 256 bins, no empty leaves and {MAX_ROWS} examples"
            )

    def fit_split(self, examples: Examples, split: Split) -> BoostedModel:
        return boost(examples, [BoostingRun(self, split)])[0].model

    def score_splits(self, examples: Examples, splits: Sequence[Split]) -> DataFrame:
        runs = boost(examples, [BoostingRun(self, split) for split in splits])
        return staged_scores(examples, runs, [self.trees]).select(
            *examples.identity, "score"
        )

    def offer(self, tree_idx: int, num_features: int) -> np.ndarray:
        """Return the sorted feature indices sampled for the given tree."""
        shuffled = np.random.default_rng([self.seed, tree_idx]).permutation(
            num_features
        )
        return np.sort(shuffled[: max(round(self.column_share * num_features), 1)])

    def leaf_values(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Return each leaf's Newton step with shrinkage, clipped to ensure the loss decreases."""
        max_step = math.log(2 / self.learning_rate)
        step = self.learning_rate * residuals / (hessians + self.l2)
        return round_to_grid(step.clip(-max_step, max_step))


@dataclass(frozen=True, eq=False)
class BoostingRun:
    """Training state for one configuration and split, including the trees ``grown`` so far."""

    settings: Boosting
    split: Split
    grown: Trees = field(default_factory=lambda: Trees.joined([]))

    @property
    def model(self) -> BoostedModel:
        """The current model, with the split's smoothed prior log odds as its base score."""
        odds = (self.split.positives + 0.5) / (
            self.split.examples - self.split.positives + 0.5
        )
        return BoostedModel(
            self.split.preparation, float(round_to_grid(math.log(odds))), self.grown
        )

    @property
    def missing(self) -> range:
        """Indices of the trees that have not been trained yet."""
        return range(len(self.grown), self.settings.trees if self.split.examples else 0)


def boost(examples: Examples, runs: Sequence[BoostingRun]) -> list[BoostingRun]:
    """Train each run up to its configured number of trees."""
    if (
        sum(run.settings.trees << (run.settings.max_depth + 1) for run in runs)
        > MAX_NODES
    ):
        raise ValueError(
            f"these runs could grow over {MAX_NODES} nodes; boost fewer at a time"
        )
    # Schedule the most expensive tasks first to avoid stragglers at the end of the stage.
    by_cost = sorted(
        runs, key=lambda run: -len(run.missing) * run.settings.column_share
    )
    new_trees = {}
    for limit in {run.settings.max_examples for run in runs if run.missing}:
        run_group = [
            run for run in by_cost if run.missing and run.settings.max_examples == limit
        ]
        new_trees.update(
            zip(run_group, _grow_remaining_trees(examples.sample(limit), run_group))
        )
    return [
        (
            replace(run, grown=Trees.joined([run.grown, new_trees[run]]))
            if run in new_trees
            else run
        )
        for run in runs
    ]


def staged_scores(
    examples: Examples,
    runs: Sequence[BoostingRun],
    stages: Sequence[int],
    all_folds: bool = False,
) -> DataFrame:
    """Score each run's held-out rows (all if ``all_folds``) at each tree count in ``stages``."""
    id_cols, stages = examples.identity, sorted(stages)
    models = [(run_idx, run.split.fold, run.model) for run_idx, run in enumerate(runs)]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run_idx, fold, model in models:
                subset = (
                    batch
                    if all_folds
                    else batch.filter(column_to_numpy(batch, "fold") == fold)
                )
                if subset.num_rows:
                    matrix = model.preparation.matrix(subset)
                    deltas = [
                        model.trees.total(matrix, *span)
                        for span in zip([0, *stages], stages)
                    ]
                    scores = _sigmoid(model.base + np.cumsum(deltas, axis=0)).T
                    yield (
                        subset.select(id_cols)
                        .append_column(
                            "run",
                            pa.repeat(pa.scalar(run_idx, pa.int32()), len(subset)),
                        )
                        .append_column("scores", matrix_to_list_array(scores))
                    )

    schema = extend_schema(
        examples.rows.select(*id_cols), "run int, scores array<double>"
    )
    return (
        ensure_min_partitions(examples.rows)
        .mapInArrow(score_batches, schema)
        .select(*id_cols, "run", posexplode("scores").alias("stage", "score"))
        .select(*id_cols, "run", lit(stages)[col("stage")].alias("trees"), "score")
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def _grow_remaining_trees(sample: Examples, runs: Sequence[BoostingRun]) -> list[Trees]:
    """Train each run's remaining trees on its training folds of a bounded sample."""
    splits = [run.split for run in runs]
    feature_indices = get_feature_indices(splits)

    def train_run(table: pa.Table) -> pa.Table:
        run_idx = table["split"][0].as_py()
        run = runs[run_idx]
        settings = runs[run_idx].settings
        matrix = list_column_to_matrix(table, "vector")[:, feature_indices[run_idx]]
        labels = column_to_numpy(table, "label")
        edges = compute_bin_edges(matrix, settings.bins)
        binned = assign_bins(matrix, edges)
        margins = run.model.base + run.grown.total(matrix)
        new_trees = []
        for tree_idx in run.missing:
            feature_subset = settings.offer(tree_idx, len(binned))
            probs = _sigmoid(margins)
            derivatives = round_to_grid(labels - probs), round_to_grid(
                probs * (1 - probs)
            )
            limits = settings.max_depth, settings.min_leaf
            tree, leaf_ids = grow_tree(
                binned[feature_subset], edges.shape[1], derivatives[0], *limits
            )
            values = settings.leaf_values(
                *(np.bincount(leaf_ids, d, len(tree.node)) for d in derivatives)
            )
            margins += values.take(leaf_ids)
            new_trees.append(replace(tree.with_features(feature_subset), value=values))
        return (
            Trees.joined(new_trees)
            .with_thresholds(edges)
            .to_arrow(run=run_idx, tree=run.missing)
        )

    trees = (
        sample.training_vectors(splits)
        .select("split", "label", "vector")
        .repartitionById(len(runs), "split")
        .groupBy("split")
        .applyInArrow(train_run, f"run bigint, tree bigint, {TREE_SCHEMA}")
        .toArrow()
        .sort_by("tree")
    )
    run_indices = column_to_numpy(trees, "run")
    return [
        Trees.from_arrow(trees.filter(run_indices == run_idx))
        for run_idx in range(len(runs))
    ]
