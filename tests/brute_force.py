"""Brute-force, single-machine reference models that use examples built with SQL."""

import numpy as np
import pandas as pd

from tests.comparing import run_sql
from touchline.plans.features_sql import FOLDS_CTE

KEYS = ["player_id", "position_id", "label"]

_CANDIDATE_VALUES_SQL = """
SELECT player_id, position_id, attribute_id, avg(attribute_value) AS value FROM new_ratings
WHERE isfinite(attribute_value) AND player_id IS NOT NULL AND position_id <> 1
  AND attribute_id IS NOT NULL
GROUP BY ALL
"""


def examples(data_dir: str, folds: int = 10) -> pd.DataFrame:
    """Load features without imputing missing values, indexed and sorted by the keys and fold."""
    query = f"""
        WITH {FOLDS_CTE} SELECT *, fold_{folds} AS fold
        FROM example_values JOIN folds USING (player_id, position_id, label)
    """
    return _pivot_attributes(run_sql(data_dir, query).to_pandas(), [*KEYS, "fold"])


def load_candidates(data_dir: str) -> pd.DataFrame:
    return _pivot_attributes(
        run_sql(data_dir, _CANDIDATE_VALUES_SQL).to_pandas(), KEYS[:2]
    )


def _pivot_attributes(long_df: pd.DataFrame, index: list[str]) -> pd.DataFrame:
    wide_df = long_df.pivot(
        index=index, columns="attribute_id", values="value"
    ).sort_index()
    wide_df.insert(
        0, "position_id", get_index_level(wide_df, "position_id").astype(float)
    )
    return wide_df.rename(columns=str)


def get_index_level(data: pd.DataFrame | pd.Series, name: str) -> np.ndarray:
    return data.index.get_level_values(name).to_numpy()


def preprocess_features(
    training: pd.DataFrame, other: pd.DataFrame, standardized: bool = False
):
    training = training.dropna(axis="columns", how="all")
    means = training.mean()
    imputed_dfs = [
        df.reindex(columns=training.columns).fillna(means) for df in (training, other)
    ]
    if not standardized:
        return imputed_dfs
    stddevs = training.std(ddof=0).replace(0, 1)
    means["position_id"], stddevs["position_id"] = 0, 1
    return [(df - means) / stddevs for df in imputed_dfs]


def logistic_objective(training: pd.DataFrame, coefficients: np.ndarray) -> float:
    """Return the L2-regularized log loss. The last coefficient is the intercept."""
    margins = training.to_numpy() @ coefficients[:-1] + coefficients[-1]
    loss = np.logaddexp(0, margins) - get_index_level(training, "label") * margins
    return loss.sum() + coefficients[:-1] @ coefficients[:-1] / 2


def fit_logistic_coefficients(training: pd.DataFrame) -> np.ndarray:
    inputs = np.column_stack([training, np.ones(len(training))])
    ridge = np.diag([1.0] * training.shape[1] + [0.0])
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(120):
        probs = np.exp(-np.logaddexp(0, -inputs @ coefficients))
        gradient = (
            inputs.T @ (probs - get_index_level(training, "label"))
            + ridge @ coefficients
        )
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + ridge
        coefficients -= 0.4 * np.linalg.solve(hessian, gradient)
    return coefficients


def logistic_scores(training: pd.DataFrame, other: pd.DataFrame) -> pd.Series:
    coefficients = fit_logistic_coefficients(training)
    return np.exp(-np.logaddexp(0, -(other @ coefficients[:-1] + coefficients[-1])))


def neighbours(
    training: pd.DataFrame, other: pd.DataFrame, other_players: bool = False
):
    """Return the indices and distances of each row's five nearest training rows."""
    train_vectors = training.to_numpy()
    players = get_index_level(training, "player_id")
    results = []
    for vector, player in zip(other.to_numpy(), get_index_level(other, "player_id")):
        sq_distances = ((train_vectors - vector) ** 2).sum(axis=1)
        eligible = (
            np.flatnonzero(players != player)
            if other_players
            else np.arange(len(train_vectors))
        )
        rounded = sq_distances[eligible].round(6)
        candidates = np.flatnonzero(rounded <= np.sort(rounded)[:5].max(initial=0))
        nearest = eligible[
            candidates[np.argsort(rounded[candidates], kind="stable")[:5]]
        ]
        results.append((nearest, np.sqrt(sq_distances[nearest])))
    return results


def knn_scores(training: pd.DataFrame, other: pd.DataFrame) -> pd.Series:
    labels = get_index_level(training, "label")
    return pd.Series(
        [labels[idx].mean() for idx, _ in neighbours(training, other)], other.index
    )


def similar_players(data_dir: str) -> pd.DataFrame:
    training, candidates = preprocess_features(
        examples(data_dir), load_candidates(data_dir)
    )
    rows = [
        (*candidate, rank, *training.index[idx][:3], distance)
        for candidate, nearest in zip(
            candidates.index, neighbours(training, candidates, other_players=True)
        )
        for rank, (idx, distance) in enumerate(zip(*nearest), start=1)
    ]
    columns = [*KEYS[:2], "rank", *(f"neighbour_{name}" for name in KEYS), "distance"]
    return pd.DataFrame(rows, columns=columns)


def held_out(df: pd.DataFrame, score_fn, standardized: bool = False) -> pd.Series:
    folds = get_index_level(df, "fold")
    splits = (
        preprocess_features(df[folds != f], df[folds == f], standardized)
        for f in np.unique(folds)
    )
    return pd.concat(score_fn(*split) for split in splits).sort_index()


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1, None] - scores[labels == 0]
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else np.nan


def mean_fold_metrics(scores: pd.Series) -> dict[str, float]:
    def compute_metrics(fold: pd.Series) -> dict[str, float]:
        labels = get_index_level(fold, "label")
        predictions = (fold > 0.5).to_numpy()
        true_positives = (labels * predictions).sum()
        return {
            "roc_auc": roc_auc(labels, fold),
            "f1": 2 * true_positives / max(labels.sum() + predictions.sum(), 1),
            "precision": true_positives / max(predictions.sum(), 1),
            "recall": true_positives / max(labels.sum(), 1),
            "accuracy": (labels == predictions).mean(),
        }

    return (
        pd.DataFrame(compute_metrics(fold) for _, fold in scores.groupby("fold"))
        .mean()
        .to_dict()
    )
