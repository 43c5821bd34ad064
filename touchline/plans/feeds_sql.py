"""DuckDB SQL equivalents of the jobs in ``feeds``."""

from touchline.plans.features_sql import PROFILES_CTE, build_join_condition

_KEY_COLUMNS = "task_response_id, match_id, evaluator_id, player_id"

LATEST_RATINGS_CTE = f"""
latest_ratings AS (
  SELECT * FROM rating_feed
  QUALIFY row_number() OVER (
    PARTITION BY {_KEY_COLUMNS}, attribute_id ORDER BY rated_at DESC NULLS LAST, message_id DESC) = 1
)"""

_MERGED_RATINGS_CTE = f"""{LATEST_RATINGS_CTE}, merged_ratings AS (
  SELECT r.*, NULL::BIGINT AS message_id
  FROM ratings r ANTI JOIN latest_ratings m ON {build_join_condition("r", "m", "attribute_id")}
  UNION ALL
  SELECT {_KEY_COLUMNS}, position_id, analysis_id, attribute_id, attribute_value, message_id
  FROM latest_ratings WHERE withdrawn IS NOT TRUE
)"""

_MERGED_VERDICTS_CTE = f"""
latest_verdicts AS (
  SELECT * FROM verdict_feed
  QUALIFY row_number() OVER (
    PARTITION BY {_KEY_COLUMNS} ORDER BY decided_at DESC NULLS LAST, message_id DESC) = 1
), merged_verdicts AS (
  SELECT v.*, 'untouched' AS outcome FROM verdicts v ANTI JOIN latest_verdicts m ON {build_join_condition("v", "m")}
  UNION ALL
  SELECT {_KEY_COLUMNS}, potential_label,
         CASE WHEN NOT EXISTS (FROM verdicts v WHERE {build_join_condition("v", "m")}) THEN 'inserted'
              WHEN EXISTS (FROM verdicts v WHERE {build_join_condition("v", "m")}
                           AND v.potential_label IS DISTINCT FROM m.potential_label) THEN 'revised'
              ELSE 'confirmed' END
  FROM latest_verdicts m
)"""

MERGE_RATING_FEED = f"WITH {_MERGED_RATINGS_CTE} SELECT * FROM merged_ratings"

MERGE_VERDICT_FEED = f"WITH {_MERGED_VERDICTS_CTE} SELECT * FROM merged_verdicts"

REFRESH_FEATURE_TABLE = f"""
WITH {_MERGED_RATINGS_CTE}, {_MERGED_VERDICTS_CTE}
SELECT * FROM (
  WITH ratings AS (FROM merged_ratings), verdicts AS (FROM merged_verdicts), {PROFILES_CTE}
  SELECT * FROM means
)
"""
