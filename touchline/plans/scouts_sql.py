"""DuckDB SQL equivalents of the jobs in ``scouts``."""

from touchline.plans.features_sql import PROFILES_CTE

SCOUT_SUMMARY = """
WITH scored AS (
  SELECT evaluator_id, task_response_id, player_id, attribute_id,
         CASE WHEN isfinite(attribute_value) AND attribute_id IS NOT NULL THEN attribute_value END
           AS value
  FROM ratings
), work AS (
  SELECT *, value - avg(value) OVER (PARTITION BY attribute_id) AS surplus FROM scored
  UNION ALL BY NAME
  SELECT evaluator_id, CASE WHEN potential_label = 'highlighted' THEN 1
                            WHEN potential_label IN ('average', 'below_average') THEN 0 END
                         AS highlighted
  FROM verdicts
)
SELECT evaluator_id, count(DISTINCT task_response_id) AS reports,
       count(DISTINCT player_id) AS players, count(value) AS value_count, avg(value) AS mean_value,
       avg(surplus) AS leniency, count(highlighted) AS verdict_count,
       avg(highlighted) AS highlighted_share
FROM work WHERE evaluator_id IS NOT NULL GROUP BY evaluator_id
"""

SCOUT_AGREEMENT = """
WITH opinions AS (
  SELECT DISTINCT match_id, player_id, evaluator_id, potential_label FROM verdicts
  WHERE potential_label IN ('average', 'highlighted', 'below_average')
)
SELECT own.evaluator_id, count(DISTINCT (match_id, player_id, own.potential_label)) AS opinions,
       count(*) AS pairs,
       count(*) FILTER (own.potential_label = other.potential_label) AS agreeing_pairs,
       agreeing_pairs / pairs AS agreement
FROM opinions own JOIN opinions other USING (match_id, player_id)
WHERE own.evaluator_id <> other.evaluator_id GROUP BY own.evaluator_id
"""

SCOUT_ADJUSTED_FEATURES = f"""
WITH adjusted AS (
  SELECT * REPLACE (
    CASE WHEN min(attribute_value) OVER scout = max(attribute_value) OVER scout THEN 0
         ELSE (attribute_value - avg(attribute_value) OVER scout)
              / stddev_pop(attribute_value) OVER scout
    END AS attribute_value)
  FROM ratings WHERE isfinite(attribute_value) WINDOW scout AS (PARTITION BY evaluator_id)
)
SELECT * FROM (
  WITH ratings AS (SELECT * FROM adjusted), {PROFILES_CTE}
  SELECT * EXCLUDE (mean_value), mean_value AS adjusted_mean FROM means
)
"""
