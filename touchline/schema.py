"""Table schemas, key columns and constants for the scouting data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Join keys between ratings and verdicts: report, match, scout and player.
VERDICT_KEYS = ("task_response_id", "match_id", "evaluator_id", "player_id")
RATING_KEYS = (*VERDICT_KEYS, "attribute_id")

# A candidate is a player-position pair. Profiles add the verdict; examples add the class index.
CANDIDATE_KEYS = ("player_id", "position_id")
PROFILE_KEYS = (*CANDIDATE_KEYS, "potential_label")
EXAMPLE_KEYS = (*CANDIDATE_KEYS, "label")

# Goalkeepers are rated on different attributes from outfield players.
GOALKEEPER_POSITION_ID = 1

# Verdict labels a scout can assign.
AVERAGE = "average"
HIGHLIGHTED = "highlighted"
BELOW_AVERAGE = "below_average"
KNOWN_LABELS = (AVERAGE, HIGHLIGHTED, BELOW_AVERAGE)

# Target labels for classification, ordered by class index.
CLASS_LABELS = (AVERAGE, HIGHLIGHTED)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID_COLUMN_TYPES = dict.fromkeys(VERDICT_KEYS, LongType())
_VERDICT_COLUMN_TYPES = dict(_ID_COLUMN_TYPES, potential_label=StringType())
_RATING_COLUMN_TYPES = dict(
    _ID_COLUMN_TYPES,
    position_id=IntegerType(),
    analysis_id=LongType(),
    attribute_id=IntegerType(),
    attribute_value=DoubleType(),
)

RATINGS_SCHEMA = _table(**_RATING_COLUMN_TYPES)
VERDICTS_SCHEMA = _table(**_VERDICT_COLUMN_TYPES)
DELIVERED_FILES_SCHEMA = _table(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampType(),
    content=StringType(),
)

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "new_ratings": RATINGS_SCHEMA,
    "verdicts": VERDICTS_SCHEMA,
    "rating_files": DELIVERED_FILES_SCHEMA,
    "verdict_files": DELIVERED_FILES_SCHEMA,
    "rating_feed": _table(
        message_id=LongType(),
        rated_at=TimestampType(),
        received_at=TimestampType(),
        **_RATING_COLUMN_TYPES,
        withdrawn=BooleanType(),
    ),
    "verdict_feed": _table(
        message_id=LongType(),
        decided_at=TimestampType(),
        received_at=TimestampType(),
        **_VERDICT_COLUMN_TYPES,
    ),
    "score_log": _table(
        player_id=LongType(),
        position_id=IntegerType(),
        label=IntegerType(),
        model_name=StringType(),
        fold=IntegerType(),
        score=DoubleType(),
    ),
}
