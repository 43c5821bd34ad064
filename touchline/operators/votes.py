"""Ensemble voting over the scores of multiple models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if

from touchline.operators.metrics import prediction

# Round mean scores before thresholding so floating-point summation order cannot change a vote.
_SOFT_VOTE_DECIMALS = 12


def majority_vote(positive_votes: Column, member_count: Column) -> Column:
    """Return class 1 if more than half of the members vote for it; ties return class 0."""
    return (2 * positive_votes > member_count).cast("int")


def aggregate_votes(member_scores: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the hard and soft vote per key, given one ``score`` per key and ensemble member."""
    members = count("score")
    votes = count_if(prediction() == 1)
    mean_score = avg("score")
    return member_scores.groupBy(*key_cols).agg(
        members.cast("int").alias("members"),
        votes.cast("int").alias("votes"),
        majority_vote(votes, members).alias("hard_prediction"),
        mean_score.alias("soft_score"),
        prediction(F.round(mean_score, _SOFT_VOTE_DECIMALS)).alias("soft_prediction"),
    )
