"""DuckDB SQL equivalents of the jobs in ``features``, and CTEs shared with other SQL modules."""


def build_join_condition(left: str, right: str, *extra_keys: str) -> str:
    """Build a null-safe join condition on the four shared ID columns and ``extra_keys``."""
    keys = ("task_response_id", "match_id", "evaluator_id", "player_id", *extra_keys)
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )


JOINED_CTE = f"""
joined AS (
  SELECT r.*, v.potential_label FROM ratings r LEFT JOIN verdicts v ON {build_join_condition("r", "v")}
), outfield AS (
  SELECT * FROM joined
  WHERE position_id IS DISTINCT FROM 1 AND potential_label IS DISTINCT FROM 'below_average'
)"""

PROFILES_CTE = f"""{JOINED_CTE}, means AS (
  SELECT player_id, position_id, potential_label, attribute_id, avg(attribute_value) AS mean_value
  FROM outfield
  WHERE isfinite(attribute_value) AND player_id IS NOT NULL AND position_id IS NOT NULL
    AND potential_label IS NOT NULL AND attribute_id IS NOT NULL
  GROUP BY ALL
), profiles AS (
  SELECT DISTINCT player_id, position_id, potential_label FROM means
), cells AS (
  SELECT * FROM (
    SELECT *, unnest((SELECT list(DISTINCT attribute_id) FROM means)) AS attribute_id FROM profiles
  ) LEFT JOIN means USING (player_id, position_id, potential_label, attribute_id)
)"""

EXAMPLES_CTE = f"""{PROFILES_CTE}, example_values AS (
  SELECT player_id, position_id, (potential_label = 'highlighted')::INT AS label, attribute_id,
         mean_value AS value
  FROM means WHERE potential_label IN ('average', 'highlighted')
), examples AS (
  SELECT DISTINCT player_id, position_id, label FROM example_values
), fills AS (
  SELECT attribute_id, avg(value) AS fill, row_number() OVER (ORDER BY attribute_id) AS place
  FROM example_values GROUP BY attribute_id
)"""


def _build_fold_assignment_sql(num_folds: int) -> str:
    """Build a subquery that assigns stratified folds.

    Folds are assigned round-robin to rows ordered by class, then sorted within each class.
    """
    return f"""(
      SELECT label, (turn % {num_folds})::INT AS fold_{num_folds},
             row_number() OVER (PARTITION BY label ORDER BY turn % {num_folds}) AS place
      FROM turns
    )"""


FOLDS_CTE = f"""{EXAMPLES_CTE}, turns AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY player_id, position_id) AS place,
         row_number() OVER (
           ORDER BY label <> (SELECT first(label ORDER BY player_id, position_id, label)
                              FROM examples), player_id, position_id
         ) - 1 AS turn
  FROM examples
), folds AS (
  SELECT player_id, position_id, label, fold_3, fold_5, fold_10
  FROM turns JOIN {_build_fold_assignment_sql(3)} USING (label, place) JOIN {_build_fold_assignment_sql(5)} USING (label, place)
  JOIN {_build_fold_assignment_sql(10)} USING (label, place)
)"""

ATTACH_LABELS = f"WITH {JOINED_CTE} SELECT * FROM joined"

OUTFIELD_RATINGS = f"""
WITH {JOINED_CTE}
SELECT player_id, position_id, potential_label, attribute_id, attribute_value FROM outfield
"""

BUILD_FEATURE_TABLE = f"WITH {PROFILES_CTE} SELECT * FROM cells"

ENCODE_LABELS = f"""
WITH {PROFILES_CTE}
SELECT *, (dense_rank() OVER (ORDER BY potential_label) - 1)::INT AS label_code FROM profiles
"""

STANDARDIZE_FEATURES = f"""
WITH {PROFILES_CTE}
SELECT player_id, position_id, potential_label, attribute_id,
       CASE WHEN min(mean_value) OVER attribute = max(mean_value) OVER attribute THEN 0 * mean_value
            ELSE (mean_value - avg(mean_value) OVER attribute)
                 / stddev_pop(mean_value) OVER attribute
       END AS z_score
FROM cells WINDOW attribute AS (PARTITION BY attribute_id)
"""

TRAINING_MATRIX = f"""
WITH {EXAMPLES_CTE}
SELECT *, 0 AS feature_index, 'position_id' AS feature, position_id::DOUBLE AS value,
       false AS filled
FROM examples
UNION ALL
SELECT player_id, position_id, label, place::INT, attribute_id::VARCHAR, coalesce(value, fill),
       value IS NULL
FROM (SELECT *, unnest((SELECT list(attribute_id) FROM fills)) AS attribute_id FROM examples)
JOIN fills USING (attribute_id)
LEFT JOIN example_values USING (player_id, position_id, label, attribute_id)
"""

STRATIFIED_FOLDS = f"WITH {FOLDS_CTE} SELECT * FROM folds"
