"""DuckDB SQL equivalents of the jobs in ``ingest``."""

from touchline.plans.features_sql import PROFILES_CTE

_ID_COLUMN_TYPES = dict.fromkeys(
    ["task_response_id", "match_id", "evaluator_id", "player_id"], "BIGINT"
)
_VERDICT_COLUMN_TYPES = dict(_ID_COLUMN_TYPES, potential_label="VARCHAR")
_RATING_COLUMN_TYPES = dict(
    _ID_COLUMN_TYPES,
    position_id="INT",
    analysis_id="BIGINT",
    attribute_id="INT",
    attribute_value="DOUBLE",
)


def _build_line_parsing_cte(record_type: str, column_types: dict[str, str]) -> str:
    """Build the CTEs that parse and validate the lines of ``<record_type>_files``.

    ``<record_type>_lines`` includes a rejection reason for each invalid line, and
    ``good_<record_type>_lines`` holds the valid lines as typed columns.
    """
    checks, select_exprs = [], []
    for field_no, (name, sql_type) in enumerate(column_types.items(), start=1):
        raw_value = f"fields[{field_no}]"
        is_present = f"{raw_value} NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL')"
        pattern = r"-?[0-9]+(\.[0-9]+)?" if sql_type == "DOUBLE" else "-?[0-9]+"
        cast_expr = f"try_cast({raw_value} AS {sql_type})"
        select_exprs.append(f"CASE WHEN {is_present} THEN {cast_expr} END AS {name}")
        if sql_type != "VARCHAR":
            is_valid = f"regexp_full_match({raw_value}, '{pattern}') AND {cast_expr} IS NOT NULL"
            checks.append(f"WHEN {is_present} AND NOT ({is_valid}) THEN {field_no}")
    return rf"""
{record_type}_texts AS (
  SELECT file_id, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line
  FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM {record_type}_files)
), {record_type}_lines AS (
  SELECT *, string_split(line, ';') AS fields,
         CASE WHEN len(fields) <> {len(column_types)} THEN NULL {" ".join(checks)} END AS field_no,
         CASE WHEN len(fields) <> {len(column_types)} THEN 'field_count'
              WHEN field_no IS NOT NULL THEN 'bad_number' END AS reason
  FROM {record_type}_texts WHERE line_no > 1 AND line <> ''
), good_{record_type}_lines AS (
  SELECT file_id, line_no, {", ".join(select_exprs)} FROM {record_type}_lines WHERE reason IS NULL
)"""


RATING_LINES_CTE = _build_line_parsing_cte("rating", _RATING_COLUMN_TYPES)
VERDICT_LINES_CTE = _build_line_parsing_cte("verdict", _VERDICT_COLUMN_TYPES)

LOAD_RATING_FILES = (
    f"WITH {RATING_LINES_CTE} SELECT * EXCLUDE (line_no) FROM good_rating_lines"
)

LOAD_VERDICT_FILES = f"""
WITH {VERDICT_LINES_CTE}
SELECT * EXCLUDE (line_no),
       coalesce(potential_label IN ('average', 'highlighted', 'below_average'), false)
         AS known_label
FROM good_verdict_lines
"""

FILES_TO_FEATURE_TABLE = f"""
WITH {RATING_LINES_CTE}, {VERDICT_LINES_CTE},
ratings AS (SELECT * FROM good_rating_lines),
verdicts AS (SELECT * FROM good_verdict_lines), {PROFILES_CTE}
SELECT * FROM cells
"""

REJECTED_FILE_LINES = f"""
WITH {RATING_LINES_CTE}, {VERDICT_LINES_CTE}
SELECT source, file_id, line_no, line, reason, field_no
FROM (
  SELECT 'rating_files' AS source, * FROM rating_lines
  UNION ALL SELECT 'verdict_files', * FROM verdict_lines
)
WHERE reason IS NOT NULL
"""

FILE_HEAD_AND_TAIL = f"""
WITH {RATING_LINES_CTE}
SELECT section, (row_number() OVER (PARTITION BY section ORDER BY file_id, line_no))::INT AS place,
       * EXCLUDE (section)
FROM (
  (SELECT 'head' AS section, * FROM good_rating_lines ORDER BY file_id, line_no LIMIT 5)
  UNION ALL
  (SELECT 'tail', * FROM good_rating_lines ORDER BY file_id DESC, line_no DESC LIMIT 5)
)
"""
