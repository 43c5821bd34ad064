"""DuckDB SQL equivalents of the jobs in ``audits``."""

from touchline.plans.features_sql import EXAMPLES_CTE, FOLDS_CTE

JOIN_AUDIT = """
WITH counted AS (
  SELECT task_response_id, match_id, evaluator_id, player_id, count(rating) AS rating_rows,
         count(verdict) AS verdict_rows, count(DISTINCT potential_label) AS labels
  FROM (SELECT *, 1 AS rating FROM ratings UNION ALL BY NAME SELECT *, 1 AS verdict FROM verdicts)
  GROUP BY ALL
)
SELECT *, CASE WHEN rating_rows = 0 THEN 'no_ratings' WHEN verdict_rows = 0 THEN 'no_verdict'
               WHEN labels > 1 THEN 'conflicting_verdicts' ELSE 'repeated_verdict' END AS problem,
       rating_rows * greatest(verdict_rows - 1, 0) AS extra_rows
FROM counted WHERE rating_rows = 0 OR verdict_rows <> 1
"""

_FUNNEL_STEPS = {
    "ratings": "ratings",
    "joined": "joined",
    "outfield": "joined WHERE position_id IS DISTINCT FROM 1",
    "common_labels": "outfield",
    "complete": """outfield
      WHERE isfinite(attribute_value) AND player_id IS NOT NULL AND position_id IS NOT NULL
        AND potential_label IS NOT NULL AND attribute_id IS NOT NULL""",
    "profiles": "profiles",
    "examples": "examples",
}

PREPARATION_FUNNEL = f"WITH {EXAMPLES_CTE}" + "UNION ALL".join(f"""
SELECT {step_no} AS step_no, '{step}' AS step, count(*) AS row_count,
       count(DISTINCT player_id) AS players
FROM {source_sql}
""" for step_no, (step, source_sql) in enumerate(_FUNNEL_STEPS.items(), start=1))

PLAYERS_WITH_CONFLICTING_LABELS = """
SELECT player_id, count(*) FILTER (potential_label = 'average') AS average_count,
       count(*) FILTER (potential_label = 'highlighted') AS highlighted_count,
       count(*) FILTER (potential_label = 'below_average') AS below_average_count,
       count(DISTINCT evaluator_id) AS scouts, count(DISTINCT match_id) AS matches,
       CASE WHEN average_count > greatest(highlighted_count, below_average_count) THEN 'average'
            WHEN highlighted_count > greatest(average_count, below_average_count) THEN 'highlighted'
            WHEN below_average_count > greatest(average_count, highlighted_count)
              THEN 'below_average'
       END AS majority_label
FROM (SELECT DISTINCT * FROM verdicts)
WHERE player_id IS NOT NULL AND potential_label IN ('average', 'highlighted', 'below_average')
GROUP BY player_id HAVING count(DISTINCT potential_label) > 1
"""

FOLD_PLAYER_OVERLAP = f"""
WITH {FOLDS_CTE}, marked AS (
  SELECT *,
         EXISTS (FROM folds o WHERE o.player_id = f.player_id AND o.fold_10 <> f.fold_10) AS shared,
         EXISTS (FROM folds o WHERE o.player_id = f.player_id AND o.fold_10 <> f.fold_10
                                AND o.label <> f.label) AS opposite
  FROM folds f
)
SELECT fold_10 AS fold, count(*) AS examples, count(*) FILTER (label = 1) AS positives,
       count(DISTINCT player_id) AS players, count(*) FILTER (shared) AS shared_examples,
       count(*) FILTER (opposite) AS opposite_examples, avg(shared::INT) AS shared_share
FROM marked GROUP BY fold_10
"""

NEW_RATING_DRIFT = """
WITH used AS (
  SELECT * FROM (SELECT *, 0 AS is_new FROM ratings UNION ALL SELECT *, 1 FROM new_ratings)
  WHERE isfinite(attribute_value) AND attribute_id IS NOT NULL AND position_id IS DISTINCT FROM 1
), gaps AS (
  SELECT *, abs(sum(is_new) OVER below / nullif(sum(is_new) OVER whole, 0)
                - sum(1 - is_new) OVER below / nullif(sum(1 - is_new) OVER whole, 0)) AS gap
  FROM used
  WINDOW whole AS (PARTITION BY attribute_id),
         below AS (PARTITION BY attribute_id ORDER BY attribute_value)
)
SELECT attribute_id,
       CASE WHEN max(is_new) = 0 THEN 'old_only' WHEN min(is_new) = 1 THEN 'new_only'
            ELSE 'both' END AS status,
       count(*) FILTER (is_new = 0) AS old_count, count(*) FILTER (is_new = 1) AS new_count,
       avg(attribute_value) FILTER (is_new = 0) AS old_mean,
       avg(attribute_value) FILTER (is_new = 1) AS new_mean, max(gap) AS max_gap
FROM gaps GROUP BY attribute_id
"""
