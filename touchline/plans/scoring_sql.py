"""DuckDB SQL equivalents of the jobs in ``scoring`` that do not require a fitted model."""

from touchline.plans.features_sql import EXAMPLES_CTE

SCORING_FEATURES = f"""
WITH {EXAMPLES_CTE}, rated AS (
  SELECT player_id, position_id, attribute_id, avg(attribute_value) AS mean_value
  FROM new_ratings
  WHERE isfinite(attribute_value) AND player_id IS NOT NULL AND position_id <> 1
    AND attribute_id IS NOT NULL
  GROUP BY ALL
), wanted AS (
  SELECT *, unnest((SELECT list(attribute_id) FROM fills)) AS attribute_id
  FROM (SELECT DISTINCT player_id, position_id FROM rated)
)
SELECT player_id, position_id, attribute_id, coalesce(mean_value, fill) AS value,
       mean_value IS NULL AS filled
FROM wanted JOIN fills USING (attribute_id)
LEFT JOIN rated USING (player_id, position_id, attribute_id)
"""
