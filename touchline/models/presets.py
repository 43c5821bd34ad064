"""Classifier presets for model comparison, and the hyperparameter grid for the selected model."""

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)

from touchline.models.base import Classifier
from touchline.models.boosting import Boosting
from touchline.models.knn import NearestNeighbours
from touchline.models.logistic import Logistic
from touchline.models.mllib import MllibClassifier

# MLlib's maximum depth is 30. Caching node IDs avoids sending the trees to every task.
_UNPRUNED_PARAMS = {"maxDepth": 30, "cacheNodeIds": True, "seed": 47}

# The study's selected model: up to 32 leaves per tree and at least 20 examples per leaf.
LEAF_BOOSTING = Boosting(trees=100, max_depth=5, learning_rate=0.1, min_leaf=20)

CLASSIFIERS: dict[str, Classifier] = {
    "logistic": Logistic(),
    "knn": NearestNeighbours(),
    "decision_tree": MllibClassifier(
        DecisionTreeClassifier, _UNPRUNED_PARAMS | {"maxBins": 256}
    ),
    "random_forest": MllibClassifier(
        RandomForestClassifier,
        _UNPRUNED_PARAMS | {"numTrees": 100, "featureSubsetStrategy": "sqrt"},
    ),
    "gradient_boosting": Boosting(trees=100, max_depth=3, learning_rate=0.1),
    "deep_boosting": Boosting(trees=100, max_depth=6, learning_rate=0.3, bins=256),
    "slow_boosting": Boosting(trees=1000, max_depth=6, learning_rate=0.01, l2=3.0),
    "leaf_boosting": LEAF_BOOSTING,
}

# Candidates are numbered in Cartesian product order, with the last parameter varying fastest.
PARAM_GRID = {
    "column_share": (0.5, 0.7, 1.0),
    "learning_rate": (0.01, 0.1),
    "trees": (500, 1500),
}

# Linear, bagged and boosted models tend to misclassify different players. The models are saved and
# sent to every scoring task, so the trees are kept shallow to bound their size.
VOTING_CLASSIFIERS = {
    "logistic": CLASSIFIERS["logistic"],
    "shallow_forest": MllibClassifier(
        RandomForestClassifier, {"numTrees": 100, "maxDepth": 8, "seed": 47}
    ),
    "short_boosting": MllibClassifier(
        GBTClassifier,
        {"maxIter": 20, "maxDepth": 3, "stepSize": 0.3, "maxBins": 256, "seed": 47},
    ),
}

# Fold counts for model comparison, hyperparameter tuning and evaluation of the tuned model.
COMPARISON_FOLDS = 10
TUNING_FOLDS = 3
ASSESSMENT_FOLDS = 5
