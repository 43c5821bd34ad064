"""Training examples, cross-validation splits, and preprocessing fitted separately on each split."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    row_number,
    var_pop,
    xxhash64,
)

from touchline.functions.batches import Batch, columns_to_matrix
from touchline.functions.columns import array_sql, double_sql
from touchline.operators.folds import Strata, stratify
from touchline.operators.profiles import build_example_table
from touchline.schema import CANDIDATE_KEYS, EXAMPLE_KEYS
from touchline.workspace import materialize

# Sentinel held-out fold for a split that trains on all examples.
NO_FOLD = -1

# Default training sample limit for tree models. It bounds the fit time and the size of an unpruned
# model. Imputation statistics still use all examples, and all examples are scored.
MAX_EXAMPLES = 50_000

# A standard deviation below this fraction of the mean is rounding noise in a constant feature.
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class FeatureTransform:
    """Column transform: impute nulls with ``fill``, subtract ``centre``, divide by ``scale``."""

    name: str
    fill: float
    centre: float = 0.0
    scale: float = 1.0

    @property
    def sql(self) -> str:
        """SQL expression for the transformed value."""
        imputed = f"coalesce(`{self.name}`, {double_sql(self.fill)})"
        return f"({imputed} - {double_sql(self.centre)}) / {double_sql(self.scale)}"


@dataclass(frozen=True)
class Preparation:
    """Ordered feature transforms that are saved with a model and applied to new rows."""

    features: tuple[FeatureTransform, ...]

    @property
    def names(self) -> list[str]:
        """The model's input column names, in order."""
        return [feature.name for feature in self.features]

    def only(self, names: Iterable[str]) -> "Preparation":
        """Return a copy restricted to the given features."""
        selected = set(names)
        return Preparation(
            tuple(feature for feature in self.features if feature.name in selected)
        )

    def vector(self) -> Column:
        """Return the preprocessed features as an array column."""
        return expr(array_sql(feature.sql for feature in self.features)).cast(
            "array<double>"
        )

    def matrix(self, batch: Batch) -> np.ndarray:
        """Return the preprocessed feature matrix for a batch."""
        params = [
            (feature.fill, feature.centre, feature.scale) for feature in self.features
        ]
        fills, centres, scales = np.reshape(params, (-1, 3)).T
        values = columns_to_matrix(batch, self.names)
        np.copyto(values, fills, where=np.isnan(values))
        values -= centres
        values /= scales
        return values

    def means(self) -> np.ndarray:
        """Return the training mean of each preprocessed feature."""
        return np.array([(f.fill - f.centre) / f.scale for f in self.features])


@dataclass(frozen=True)
class Split:
    """A cross-validation split: its training folds, their row counts and the held-out ``fold``."""

    fold: int
    training_folds: tuple[int, ...]
    examples: int
    positives: int
    preparation: Preparation


@dataclass(frozen=True, eq=False)
class Examples:
    """Stored rows with ``keys``, a 0/1 ``label``, a ``fold`` and a nullable column per feature.

    ``moments`` holds the per-fold count, sum and variance of the label and each feature. A split's
    preprocessing is derived from these, avoiding another scan and leakage from its held-out fold.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    features: tuple[str, ...]
    moments: dict[int, np.ndarray]
    scaled: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], features: Sequence[str]
    ) -> "Examples":
        """Build from stored or materialized rows, which must be unique by keys and label."""
        values = expr(array_sql(f"double(`{name}`)" for name in ("label", *features)))
        stats_df = (
            df.select("fold", posexplode(values).alias("place", "value"))
            .filter(col("value").isNotNull())
            .groupBy("fold", "place")
            .agg(count("*"), F.sum("value"), var_pop("value"))
        )
        moments: dict[int, np.ndarray] = {}
        for fold, col_idx, *stats in sorted(stats_df.collect()):
            moments.setdefault(fold, np.zeros((3, 1 + len(features))))[
                :, col_idx
            ] = stats
        return cls(df, tuple(keys), tuple(features), moments)

    @property
    def identity(self) -> list[str]:
        """The identifying columns included with held-out scores."""
        return [*self.keys, "label", "fold"]

    def standardized(self, features: Iterable[str]) -> "Examples":
        """Return a copy that scales these features to zero mean and unit variance per split."""
        return replace(self, scaled=frozenset(features))

    def sample(self, size: int) -> "Examples":
        """Downsample to ``size`` rows if there are more, keeping the full-data statistics.

        Sampling is stratified by fold and label, with at least one row per stratum. Rows with the
        smallest key hashes are selected, so the result is independent of features and partitioning.
        """
        total_rows = self.whole().examples
        if total_rows <= size:
            return self
        counts = {
            f: (int(m[0, 0] - m[1, 0]), int(m[1, 0])) for f, m in self.moments.items()
        }
        map_args = ", ".join(
            f"{fold}, {array_sql(map(str, pair))}" for fold, pair in counts.items()
        )
        stratum_size = expr(f"bigint(map({map_args})[fold][label])")
        quota = greatest(floor(stratum_size * size / total_rows), lit(1))
        key_hash = pmod(xxhash64(*self.keys), 1 << 52) / (1 << 52)
        # Prefilter by hash so only rows with a realistic chance of selection are shuffled and ranked.
        candidates_df = self.rows.filter(key_hash * stratum_size < 2 * quota + 64)
        rank = row_number().over(
            Window.partitionBy("fold", "label").orderBy(key_hash, *self.keys)
        )
        sampled_df = candidates_df.withColumn("_rank", rank).filter(
            col("_rank") <= quota
        )
        return replace(self, rows=materialize(sampled_df.drop("_rank")))

    def whole(self) -> Split:
        """Return a split that trains on all examples."""
        return self.split(NO_FOLD, list(self.moments))

    def splits(self) -> list[Split]:
        """Return one split per non-empty fold, training on all the other folds."""
        return [
            self.split(fold, [f for f in self.moments if f != fold])
            for fold in self.moments
        ]

    def split(self, fold: int, training_folds: Sequence[int]) -> Split:
        """Build a split from the training folds, dropping features that are all null in them."""
        if not training_folds:
            return Split(fold, (), 0, 0, Preparation(()))
        counts, sums, variances = np.stack(
            [self.moments[f] for f in training_folds], axis=2
        )
        features = [
            self._feature(name, counts[col_idx], sums[col_idx], variances[col_idx])
            for col_idx, name in enumerate(self.features, start=1)
            if counts[col_idx].any()
        ]
        size = int(counts[0].sum())
        positives = int(sums[0].sum())
        return Split(
            fold, tuple(training_folds), size, positives, Preparation(tuple(features))
        )

    def training_vectors(self, splits: Sequence[Split]) -> DataFrame:
        """Return each split's training rows with a preprocessed ``vector`` and 0-based ``split``."""
        return self._vectors(splits, [split.training_folds for split in splits])

    def held_out_vectors(self, splits: Sequence[Split]) -> DataFrame:
        """Return each split's held-out rows, preprocessed using its training statistics."""
        return self._vectors(splits, [(split.fold,) for split in splits])

    def shared_training_vectors(self, splits: Sequence[Split]) -> DataFrame:
        """Return each row once, with its raw ``vector`` and the ``splits`` that train on it."""
        values = expr(array_sql(f"double(`{name}`)" for name in vector_layout(splits)))
        split_ids = self._users([split.training_folds for split in splits]).alias(
            "splits"
        )
        return self.rows.select(
            split_ids, *self.identity, values.cast("array<double>").alias("vector")
        )

    def _vectors(
        self, splits: Sequence[Split], split_folds: Sequence[Sequence[int]]
    ) -> DataFrame:
        exploded_df = self.rows.withColumn("split", explode(self._users(split_folds)))
        return exploded_df.select(
            "split", *self.identity, _vector_by_split(splits).alias("vector")
        )

    def _users(self, split_folds: Sequence[Sequence[int]]) -> Column:
        """Return the indices of the ``split_folds`` entries that contain each row's fold."""

        def split_ids_sql(fold: int) -> str:
            return array_sql(
                str(idx) for idx, folds in enumerate(split_folds) if fold in folds
            )

        cases = " ".join(
            f"WHEN {fold} THEN {split_ids_sql(fold)}" for fold in self.moments or [0]
        )
        return expr(f"CASE fold {cases} END").cast("array<int>")

    def _feature(
        self, name: str, counts: np.ndarray, sums: np.ndarray, variances: np.ndarray
    ) -> FeatureTransform:
        mean = float(sums.sum() / counts.sum())
        if name not in self.scaled:
            return FeatureTransform(name, mean)
        offsets = sums / np.maximum(counts, 1) - mean
        stddev = float(np.sqrt(np.average(variances + offsets**2, weights=counts)))
        return FeatureTransform(
            name,
            mean,
            mean,
            stddev if stddev > _ROUNDING_TOLERANCE * abs(mean) else 1.0,
        )


def vector_layout(splits: Sequence[Split]) -> list[str]:
    """Return the feature order shared by all splits. A split's missing features are set to 0."""
    by_width = sorted(splits, key=lambda split: -len(split.preparation.features))
    return list(
        dict.fromkeys(name for split in by_width for name in split.preparation.names)
    )


def get_feature_indices(splits: Sequence[Split]) -> list[np.ndarray]:
    """Return the indices of each split's features within ``vector_layout``."""
    index_by_name = {name: idx for idx, name in enumerate(vector_layout(splits))}
    return [
        np.array([index_by_name[name] for name in split.preparation.names])
        for split in splits
    ]


def make_vector_preprocessor(
    splits: Sequence[Split],
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a per-split preprocessor for ``shared_training_vectors``, treating NaN as missing."""
    params = np.reshape(
        list(_get_transform_params(splits).values()), (-1, len(splits), 3)
    )

    def preprocess(split_idx: int, vectors: np.ndarray) -> np.ndarray:
        fills, centres, factors = params[:, split_idx].T.copy()
        return (np.where(np.isnan(vectors), fills, vectors) - centres) * factors

    return preprocess


def by_split_sql(numbers: Sequence[float]) -> str:
    """Return SQL that indexes ``numbers`` by the ``split`` column."""
    if len(set(numbers)) == 1:
        return double_sql(numbers[0])
    return f"{array_sql(map(double_sql, numbers))}[split]"


def _get_transform_params(
    splits: Sequence[Split],
) -> dict[str, list[tuple[float, float, float]]]:
    """Map each feature in ``vector_layout`` to its per-split fill, centre and scaling factor."""
    split_transforms = [
        dict(zip(s.preparation.names, s.preparation.features)) for s in splits
    ]

    def get_params(name: str) -> list[tuple[float, float, float]]:
        transforms = (features.get(name) for features in split_transforms)
        return [(f.fill, f.centre, 1 / f.scale) if f else (0, 0, 0) for f in transforms]

    return {name: get_params(name) for name in vector_layout(splits)}


def _vector_by_split(splits: Sequence[Split]) -> Column:
    params = _get_transform_params(splits)

    def transform_sql(name: str) -> str:
        fill, centre, factor = map(by_split_sql, zip(*params[name]))
        return f"(coalesce(`{name}`, {fill}) - {centre}) * {factor}"

    return expr(array_sql(map(transform_sql, params))).cast("array<double>")


def stratify_examples(ratings_df: DataFrame, verdicts_df: DataFrame) -> Strata:
    """Order the labelled players for stratified fold assignment."""
    return stratify(build_example_table(ratings_df, verdicts_df), EXAMPLE_KEYS)


def build_folded_examples(strata: Strata, num_folds: int) -> Examples:
    """Assign the labelled players to ``num_folds`` stratified folds."""
    return build_player_examples(strata.with_folds(fold=num_folds))


def build_single_fold_examples(
    ratings_df: DataFrame, verdicts_df: DataFrame
) -> Examples:
    """Assign all labelled players to one fold, for training without a held-out set."""
    examples_df = materialize(build_example_table(ratings_df, verdicts_df))
    return build_player_examples(examples_df.withColumn("fold", lit(0)))


def build_player_examples(df: DataFrame) -> Examples:
    """Build examples whose features are the numeric position followed by the attributes."""
    features = [
        name for name in df.columns if name not in ("player_id", "label", "fold")
    ]
    return Examples.of(df, CANDIDATE_KEYS, features)
