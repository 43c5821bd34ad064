"""Label encoding for strings, in sorted order so that codes do not depend on label frequency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions.columns import all_not_null
from touchline.operators.joins import null_safe_join
from touchline.operators.ordering import with_running_totals


def build_label_index(df: DataFrame, label_col: str) -> DataFrame:
    """Map each distinct non-null label to a ``label_code``, its zero-based index in sorted order.

    The cardinality of manually entered labels grows with the data, so the index stays distributed.
    """
    labels_df = df.select(label_col).filter(all_not_null(label_col)).distinct()
    ranked_df = with_running_totals(
        labels_df.withColumn("labels", lit(1)), [], [label_col], ["labels"]
    )
    return ranked_df.select(
        label_col, (col("labels_through") - 1).cast("int").alias("label_code")
    )


def encode(df: DataFrame, label_index: DataFrame, label_col: str) -> DataFrame:
    """Add each row's ``label_code``, or null if its label is not in ``label_index``."""
    return null_safe_join(df, label_index, [label_col], "left")


def decode(df: DataFrame, label_index: DataFrame) -> DataFrame:
    """Add the original label for each row's ``label_code``."""
    return null_safe_join(df, label_index, ["label_code"], "left")
