"""Human-readable decision rules extracted from the leaves of a shallow tree."""

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

from touchline.functions.columns import double_sql
from touchline.models.examples import Examples
from touchline.models.mllib import prepare_training_data, extract_tree_nodes

EVERYONE = "everyone"


def learn_rules(examples: Examples, max_depth: int, min_examples: int) -> Column:
    """Fit a tree on all examples and return a column describing each row's decision path."""
    split = examples.whole()
    if not split.examples:
        return lit(EVERYONE)
    # Variance is equivalent to Gini on 0/1 labels, and leaves with the same majority aren't merged.
    estimator = DecisionTreeRegressor(
        maxDepth=max_depth, minInstancesPerNode=min_examples, maxBins=256, seed=47
    )
    nodes_df = extract_tree_nodes(
        examples.rows.sparkSession,
        estimator.fit(prepare_training_data(examples, split)),
    )
    nodes = {node.id: node for node in nodes_df.collect()}

    def build_rule(node_id: int, path: list[str]) -> Column:
        node = nodes[node_id]
        if node.feature is None:
            return lit(" and ".join(path) or EVERYONE)
        feature = split.preparation.features[node.feature]
        threshold = float(f"{node.threshold:.8g}")
        left = build_rule(node.low, [*path, f"[{feature.name}] <= {threshold}"])
        right = build_rule(node.high, [*path, f"[{feature.name}] > {threshold}"])
        return when(expr(f"{feature.sql} <= {double_sql(threshold)}"), left).otherwise(
            right
        )

    return build_rule(0, [])
