"""DuckDB SQL equivalents of the jobs in ``reports``."""

from touchline.plans.features_sql import EXAMPLES_CTE, JOINED_CTE, PROFILES_CTE
from touchline.schema import RATINGS_SCHEMA


def _build_quantiles_sql(value_expr: str, *percentiles: int) -> str:
    return ", ".join(
        f"quantile_cont({value_expr}, {p / 100}::DOUBLE) AS q{p}" for p in percentiles
    )


def _build_column_report_sql(ordinal: int, name: str, data_type: str) -> str:
    numeric_expr = "NULL::DOUBLE" if data_type == "string" else f"{name}::DOUBLE"
    finite_expr = f"CASE WHEN isfinite({numeric_expr}) THEN {numeric_expr} END"
    return f"""
SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type, count(*) AS row_count,
       9 AS column_count, count(*) FILTER ({name} IS NULL OR isnan({numeric_expr})) AS missing,
       {_build_quantiles_sql(finite_expr, 0, 5, 50, 95, 99, 100)}
FROM joined
"""


_COLUMNS = [
    *((f.name, f.dataType.simpleString()) for f in RATINGS_SCHEMA),
    ("potential_label", "string"),
]

JOINED_DATA_REPORT = f"WITH {JOINED_CTE}" + "UNION ALL".join(
    _build_column_report_sql(ordinal, *column)
    for ordinal, column in enumerate(_COLUMNS, start=1)
)

POSITION_COUNTS = f"""
WITH {JOINED_CTE}
SELECT position_id, count(*) AS row_count,
       (row_number() OVER (ORDER BY count(*) DESC, position_id))::INT AS rank
FROM joined WHERE position_id <> 1 GROUP BY position_id
"""

CLASS_DISTRIBUTION = f"""
WITH {JOINED_CTE}
SELECT potential_label, count(*) AS row_count,
       round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS percent
FROM outfield WHERE potential_label IS NOT NULL GROUP BY potential_label
"""

MEAN_RATING_BY_LABEL = f"""
WITH {JOINED_CTE}
SELECT potential_label, count(*) FILTER (isfinite(attribute_value)) AS value_count,
       avg(attribute_value) FILTER (isfinite(attribute_value)) AS mean_value
FROM outfield WHERE potential_label IS NOT NULL GROUP BY potential_label
"""

FEATURE_TABLE_REPORT = f"""
WITH {PROFILES_CTE}, described AS (
  SELECT * FROM (
    VALUES ('player_id', 1, 'bigint', 0), ('position_id', 2, 'int', 0),
           ('potential_label', 3, 'string', 0)
  ) AS keys (column_name, ordinal, data_type, missing)
  UNION ALL
  SELECT attribute_id::VARCHAR, 3 + (row_number() OVER (ORDER BY attribute_id))::INT, 'double',
         count(*) - count(mean_value)
  FROM cells GROUP BY attribute_id
)
SELECT column_name, ordinal, data_type, ordinal > 3 AS is_attribute,
       (SELECT count(*) FROM profiles) AS row_count,
       (count(*) OVER ())::INT AS column_count, missing
FROM described
"""

FEATURE_QUANTILE_REPORT = f"""
WITH {PROFILES_CTE}, numbers AS (
  SELECT attribute_id::VARCHAR AS column_name, mean_value AS value FROM means
  UNION ALL SELECT 'player_id', player_id FROM profiles
  UNION ALL SELECT 'position_id', position_id FROM profiles
)
SELECT * EXCLUDE (is_attribute)
FROM ({FEATURE_TABLE_REPORT}) LEFT JOIN (
  SELECT column_name, {_build_quantiles_sql("value", 0, 5, 50, 95, 99, 100)} FROM numbers GROUP BY column_name
) USING (column_name)
"""

ATTRIBUTE_CORRELATIONS = f"""
WITH {PROFILES_CTE}, paired AS (
  SELECT a.attribute_id AS attribute_a, b.attribute_id AS attribute_b,
         a.mean_value + 0 * b.mean_value AS x, b.mean_value + 0 * a.mean_value AS y
  FROM cells a JOIN cells b USING (player_id, position_id, potential_label)
)
SELECT attribute_a, attribute_b, count(x) AS profiles,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired GROUP BY attribute_a, attribute_b
"""

ATTRIBUTE_PROFILE_BY_POSITION = f"""
WITH used AS (
  SELECT *, CASE WHEN isfinite(attribute_value) THEN attribute_value END AS value
  FROM ratings WHERE position_id IS NOT NULL AND attribute_id IS NOT NULL
), squads AS (
  SELECT position_id, count(DISTINCT player_id) AS squad FROM used GROUP BY position_id
)
SELECT position_id, attribute_id, count(*) AS row_count, count(*) - count(value) AS missing,
       count(DISTINCT player_id) FILTER (value IS NOT NULL) AS players,
       players / nullif(any_value(squad), 0) AS coverage, avg(value) AS mean_value,
       stddev_pop(value) AS deviation, {_build_quantiles_sql("value", 5, 50, 95, 99)}
FROM used JOIN squads USING (position_id) GROUP BY position_id, attribute_id
"""

ATTRIBUTE_SEPARATION = f"""
WITH {EXAMPLES_CTE}, ranked AS (
  SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
  FROM example_values WINDOW ascending AS (PARTITION BY attribute_id ORDER BY round(value, 6))
)
SELECT attribute_id, count(*) FILTER (label = 0) AS average_count,
       count(*) FILTER (label = 1) AS highlighted_count,
       avg(value) FILTER (label = 0) AS average_mean,
       avg(value) FILTER (label = 1) AS highlighted_mean,
       (avg(mid_rank) FILTER (label = 1) - (highlighted_count + 1) / 2) / nullif(average_count, 0)
         AS roc_auc
FROM ranked GROUP BY attribute_id
"""
