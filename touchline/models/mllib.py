"""Adapter for using any probabilistic MLlib classifier in model comparisons or voting ensembles."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from touchline.functions.frames import union_by_name
from touchline.models.base import Classifier, Model
from touchline.models.examples import MAX_EXAMPLES, Examples, Preparation, Split
from touchline.workspace import heap_bytes, materialize, new_temp_path, run_concurrently

# Each tree training task sends statistics for all active nodes, and each scoring task loads the
# whole model, so the overhead of small tasks outweighs the extra parallelism.
_EXAMPLES_PER_TASK = 16_384
_SCORES_PER_TASK = 524_288

# MLlib builds trees in the driver JVM. A cross-validated forest that could exceed this leaf count
# is trained in groups of trees, with concurrency limited by the driver heap size.
_LEAVES_PER_FIT = 1_500_000
_HEAP_BYTES_PER_LEAF = 256

# MLlib adds the partition index to the seed, so group seeds are spaced far apart.
_SEED_STEP = 1 << 20


@dataclass(frozen=True)
class MllibModel(Model):
    """Wraps a ``fitted`` MLlib model that uses the default input and output column names."""

    preparation: Preparation
    fitted: ProbabilisticClassificationModel

    def score(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        features = array_to_vector(self.preparation.vector()).alias("features")
        scored_df = self.fitted.transform(rows.select(*keys, features))
        return scored_df.select(*keys, vector_to_array("probability")[1].alias("score"))

    def write_parts(self, spark: SparkSession, folder: str) -> dict:
        PipelineModel([self.fitted]).save(f"{folder}/pipeline")
        return {}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, preparation: Preparation, values: dict
    ) -> "MllibModel":
        return cls(preparation, PipelineModel.load(f"{folder}/pipeline").stages[0])


@dataclass(frozen=True)
class MllibClassifier(Classifier):
    """Fits ``estimator(**params)`` on preprocessed rows from ``Examples.sample(max_examples)``."""

    estimator: type[ProbabilisticClassifier]
    params: Mapping[str, object] = field(default_factory=dict)
    max_examples: int = MAX_EXAMPLES

    def fit_split(self, examples: Examples, split: Split) -> MllibModel:
        return self._fit(examples.sample(self.max_examples), split)

    def score_splits(self, examples: Examples, splits: Sequence[Split]) -> DataFrame:
        sample = examples.sample(self.max_examples)
        spark = examples.rows.sparkSession
        train_size = min(max(split.examples for split in splits), self.max_examples)
        groups = self._tree_groups(train_size)

        def fit_and_score(split: Split, group: "MllibClassifier") -> DataFrame:
            # Materialize scores per fit, so each task loads one model and it can then be released.
            num_tasks = _num_partitions(
                examples.whole().examples - split.examples, _SCORES_PER_TASK
            )
            held_out_df = examples.rows.filter(col("fold") == split.fold).coalesce(
                num_tasks
            )
            scores_df = group._fit(sample, split, len(groups)).score(
                held_out_df, examples.identity
            )
            return materialize(scores_df).withColumn("trees", lit(group._trees))

        max_fits = heap_bytes(spark) // (
            groups[0]._most_leaves(train_size) * _HEAP_BYTES_PER_LEAF
        )
        concurrency = min(
            max(max_fits, 1), max(spark.sparkContext.defaultParallelism, len(splits))
        )
        jobs = (
            partial(fit_and_score, split, group) for split in splits for group in groups
        )
        scores_df = union_by_name(run_concurrently(spark, jobs, concurrency))
        if len(groups) == 1:
            return scores_df.drop("trees")
        # Decimal sums are order-independent, so floating-point error cannot break a tied vote.
        votes = F.sum((col("score") * col("trees")).cast("decimal(20, 12)")).cast(
            "double"
        )
        return scores_df.groupBy(*examples.identity).agg(
            (votes / self._trees).alias("score")
        )

    @property
    def _trees(self) -> int:
        return self.params.get("numTrees", 1)

    def _most_leaves(self, examples: int) -> int:
        return self._trees * min(examples, 2 ** self.params.get("maxDepth", 5))

    def _tree_groups(self, examples: int) -> list["MllibClassifier"]:
        """Split a large forest into independently seeded sub-forests, or return ``[self]``."""
        # MLlib skips feature subsampling for a single-tree forest, so each group needs at least two.
        num_groups = min(
            math.ceil(self._most_leaves(examples) / _LEAVES_PER_FIT), self._trees // 2
        )
        if num_groups < 2:
            return [self]
        seed = self.estimator(**self.params).getSeed()
        overrides = (
            {
                "numTrees": len(range(i, self._trees, num_groups)),
                "seed": seed + i * _SEED_STEP,
            }
            for i in range(num_groups)
        )
        return [
            replace(self, params={**self.params, **override}) for override in overrides
        ]

    def _fit(self, sample: Examples, split: Split, num_groups: int = 1) -> MllibModel:
        # Divide the forest's tasks among its groups, since each extra task resends every node.
        train_df = prepare_training_data(
            sample, split, self.max_examples, num_groups * _EXAMPLES_PER_TASK
        )
        return MllibModel(
            split.preparation, self.estimator(**self.params).fit(train_df)
        )


def prepare_training_data(
    examples: Examples,
    split: Split,
    max_rows: float = math.inf,
    rows_per_task: int = _EXAMPLES_PER_TASK,
) -> DataFrame:
    """Return ``label`` and ``features`` for a split's training rows, assumed to be <= ``max_rows``.

    MLlib's sampling depends on partitioning and row order, so both are fixed for reproducibility.
    """
    return (
        examples.rows.filter(col("fold").isin(*split.training_folds))
        .repartition(
            _num_partitions(min(split.examples, max_rows), rows_per_task),
            *examples.keys,
        )
        .sortWithinPartitions(*examples.identity)
        .select("label", array_to_vector(split.preparation.vector()).alias("features"))
    )


def extract_tree_nodes(spark: SparkSession, fitted: MLWritable) -> DataFrame:
    """Return a fitted tree model's nodes: ``id``, ``feature`` (null for leaves), ``threshold``,
    child IDs ``low`` and ``high``, and ``gain`` weighted by the node's example count.
    """
    # MLlib only exposes tree nodes to Python through the saved model files.
    model_path = new_temp_path(spark)
    fitted.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data")
    return nodes_df.select(
        "nodeData.*" if "nodeData" in nodes_df.columns else "*"
    ).selectExpr(
        "id",
        "nullif(split.featureIndex, -1) AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "leftChild AS low",
        "rightChild AS high",
        "gain * rawCount AS gain",
    )


def _num_partitions(rows: int, rows_per_task: int) -> int:
    return max(math.ceil(rows / rows_per_task), 1)
