"""DuckDB SQL for the expected output of each stream after it has processed all available input."""

from touchline.plans.features_sql import build_join_condition
from touchline.plans.feeds_sql import LATEST_RATINGS_CTE
from touchline.plans.ingest_sql import RATING_LINES_CTE

_HOUR = "3600000000"

STREAM_FILE_INGEST = f"""
WITH {RATING_LINES_CTE}
SELECT file_id, count(good.line_no) AS stored_rows, count(reason) AS bad_lines,
       coalesce(sum(attribute_value), 0) AS value_sum
FROM rating_files LEFT JOIN rating_lines USING (file_id)
LEFT JOIN good_rating_lines good USING (file_id, line_no)
GROUP BY file_id
"""

STREAM_PLAYER_MEANS = f"""
WITH {LATEST_RATINGS_CTE}
SELECT player_id, position_id, attribute_id, count(*) AS value_count,
       avg(attribute_value) AS mean_value
FROM latest_ratings
WHERE withdrawn IS NOT TRUE AND position_id <> 1 AND isfinite(attribute_value)
  AND player_id IS NOT NULL AND attribute_id IS NOT NULL
GROUP BY ALL
"""

STREAM_ATTACH_LABELS = f"""
SELECT r.message_id AS rating_message_id, v.message_id AS verdict_message_id, r.player_id,
       position_id, attribute_id, attribute_value, potential_label
FROM (SELECT DISTINCT * FROM rating_feed) r
JOIN (SELECT DISTINCT * FROM verdict_feed) v ON {build_join_condition("r", "v")}
WHERE withdrawn IS NOT TRUE
  AND epoch_us(r.received_at) - epoch_us(rated_at) <= 168 * {_HOUR}
  AND epoch_us(v.received_at) - epoch_us(decided_at) <= 168 * {_HOUR}
  AND abs(epoch_us(rated_at) - epoch_us(decided_at)) <= 72 * {_HOUR}
"""

STREAM_DAILY_CLASS_DISTRIBUTION = """
WITH counted AS (
  SELECT make_timestamp(epoch_us(decided_at))::DATE AS day,
         CASE WHEN potential_label IN ('average', 'highlighted', 'below_average')
              THEN potential_label ELSE 'other' END AS label_class,
         count(DISTINCT message_id) AS messages
  FROM verdict_feed WHERE decided_at IS NOT NULL AND potential_label IS NOT NULL GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY day) AS share FROM counted
"""

STREAM_FEED_QUALITY = f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS day, sum(copies)::BIGINT AS deliveries,
       count(*) AS messages,
       count(*) FILTER (task_response_id IS NULL OR match_id IS NULL OR evaluator_id IS NULL
                        OR player_id IS NULL OR attribute_id IS NULL) AS missing_ids,
       count(*) FILTER (isfinite(attribute_value) IS NOT TRUE) AS missing_values,
       count(*) FILTER (epoch_us(received_at) - epoch_us(rated_at) > 168 * {_HOUR}) AS late,
       count(*) FILTER (rated_at IS NULL) AS undated,
       min(attribute_value) FILTER (isfinite(attribute_value)) AS min_value,
       max(attribute_value) FILTER (isfinite(attribute_value)) AS max_value
FROM (SELECT *, count(*) AS copies FROM rating_feed GROUP BY ALL) GROUP BY ALL
"""
