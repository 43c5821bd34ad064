"""DuckDB SQL equivalents of the jobs in ``evaluation``."""

_SCORES_CTE = """
scores AS (
  SELECT *, (score > 0.5)::INT AS said FROM score_log WHERE label IN (0, 1) AND isfinite(score)
)"""


def _build_metrics_sql(group_cols: str) -> str:
    """Build a subquery of all metrics per group, with ROC AUC from the positives' mean rank."""
    return f"""(
  SELECT {group_cols}, count(*) AS row_count,
         count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
         count(*) FILTER (label = 1 AND said = 1) AS tp, count(*) FILTER (label < said) AS fp,
         count(*) FILTER (label = 0 AND said = 0) AS tn, count(*) FILTER (label > said) AS fn,
         tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
         2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (tp + tn) / row_count AS accuracy,
         (avg(mid_rank) FILTER (label = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc
  FROM (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mid_rank
    FROM scores WINDOW ascending AS (PARTITION BY {group_cols} ORDER BY score)
  )
  GROUP BY {group_cols}
)"""


_FOLD_METRICS_CTE = (
    f"{_SCORES_CTE}, per_fold AS {_build_metrics_sql('model_name, fold')}"
)

_VOTES_CTE = f"""{_SCORES_CTE}, member_scores AS (
  SELECT player_id, position_id, label, model_name, max(score) AS score, max(said) AS said
  FROM scores GROUP BY ALL
), voted AS (
  SELECT player_id, position_id, label, count(*)::INT AS members, sum(said)::INT AS votes,
         (votes > members / 2)::INT AS hard_prediction, avg(score) AS soft_score,
         (round(soft_score, 12) > 0.5)::INT AS soft_prediction
  FROM member_scores GROUP BY player_id, position_id, label
)"""

_ROC_CURVE_CTE = f"""{_SCORES_CTE}, curve AS (
  SELECT DISTINCT model_name, score AS threshold,
         (sum(label) OVER above)::BIGINT AS tp, (sum(1 - label) OVER above)::BIGINT AS fp,
         sum(label) OVER model AS positives, sum(1 - label) OVER model AS negatives
  FROM scores
  WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
)"""

FOLD_ROC_AUC = f"WITH {_FOLD_METRICS_CTE} SELECT model_name, fold, positives, negatives, roc_auc FROM per_fold"

FOLD_CLASS_METRICS = f"""
WITH {_FOLD_METRICS_CTE} SELECT model_name, fold, tp, fp, tn, fn, precision, recall, f1, accuracy FROM per_fold
"""

CROSS_VALIDATION_MEANS = f"""
WITH {_FOLD_METRICS_CTE}
SELECT model_name, metric, count(value)::INT AS folds, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM per_fold UNPIVOT INCLUDE NULLS (value FOR metric IN (roc_auc, f1, precision, recall, accuracy))
GROUP BY model_name, metric
"""

CROSS_VALIDATION_RMSE = f"""
WITH {_FOLD_METRICS_CTE}
SELECT model_name, count(*)::INT AS folds, sum(row_count)::BIGINT AS row_count,
       sum(fp + fn)::BIGINT AS errors, avg(sqrt((fp + fn) / row_count)) AS mean_rmse
FROM per_fold GROUP BY model_name
"""

ENSEMBLE_VOTES = f"WITH {_VOTES_CTE} SELECT * FROM voted"

ENSEMBLE_VERSUS_MEMBERS = f"""
WITH {_VOTES_CTE}
SELECT model_name, count(*) AS cases,
       count(*) FILTER (said <> label AND hard_prediction = label) AS vote_fixes,
       count(*) FILTER (said = label AND hard_prediction <> label) AS vote_breaks,
       avg((said = label)::INT) AS model_accuracy,
       avg((hard_prediction = label)::INT) AS vote_accuracy,
       2 * sum(said * label) / greatest(sum(said + label), 1) AS model_f1,
       2 * sum(hard_prediction * label) / greatest(sum(hard_prediction + label), 1) AS vote_f1
FROM member_scores JOIN voted USING (player_id, position_id, label) GROUP BY model_name
"""

ROC_CURVE_POINTS = f"""
WITH {_ROC_CURVE_CTE}
SELECT model_name, threshold, tp, fp, tp / nullif(positives, 0) AS true_positive_rate,
       fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM curve
"""

BEST_F1_THRESHOLD = f"""
WITH {_ROC_CURVE_CTE}, usual AS (SELECT model_name, f1 AS default_f1 FROM {_build_metrics_sql("model_name")})
SELECT model_name, threshold, tp / (tp + fp) AS precision, tp / greatest(positives, 1) AS recall,
       2 * tp / (tp + fp + positives) AS f1, default_f1
FROM curve JOIN usual USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC) = 1
"""

METRICS_BY_POSITION = f"""
WITH {_SCORES_CTE}
SELECT model_name, position_id, own.row_count, own.positives, own.recall, own.roc_auc,
       own.recall - pooled.recall AS recall_gap, own.roc_auc - pooled.roc_auc AS roc_auc_gap
FROM {_build_metrics_sql("model_name, position_id")} own
JOIN {_build_metrics_sql("model_name")} pooled USING (model_name)
"""

SCORE_CALIBRATION = f"""
WITH {_SCORES_CTE}
SELECT model_name, least(greatest(floor(score * 10), 0), 9)::INT AS band, count(*) AS row_count,
       avg(score) AS mean_score, avg(label) AS highlighted_share
FROM scores GROUP BY ALL
"""

MODEL_DIFFERENCE_TEST = f"""
WITH {_SCORES_CTE}, cases AS (
  SELECT player_id, position_id, label, model_name, max(score) AS score FROM scores GROUP BY ALL
), shared AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, player_id, position_id, label,
         a.score AS score_a, b.score AS score_b
  FROM cases a JOIN cases b USING (player_id, position_id, label) WHERE a.model_name < b.model_name
), placed AS (
  SELECT model_a, model_b, own.player_id, own.position_id, own.label,
         avg(0.5 + sign(own.score_a - other.score_a) * (own.label - 0.5))::DOUBLE AS a,
         avg(0.5 + sign(own.score_b - other.score_b) * (own.label - 0.5))::DOUBLE AS b
  FROM shared own LEFT JOIN (SELECT * REPLACE (1 - label AS label) FROM shared) other
    USING (model_a, model_b, label)
  GROUP BY ALL
)
SELECT model_a, model_b,
       count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       avg(a) FILTER (label = 1) AS roc_auc_a, avg(b) FILTER (label = 1) AS roc_auc_b,
       sqrt(var_samp(a - b) FILTER (label = 1) / positives
            + var_samp(a - b) FILTER (label = 0) / negatives) AS std_error,
       abs(roc_auc_a - roc_auc_b) > 1.96 * std_error AS differs
FROM placed GROUP BY model_a, model_b
"""
