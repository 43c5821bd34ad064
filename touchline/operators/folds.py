"""Stratified k-fold assignment for cross-validation, without random shuffling.

Ranking rows with a window partitioned by class would use only two tasks. Instead, rows are sorted
once across partitions and given monotonically increasing IDs. Per-partition class counts determine
the row ID at which each fold starts, so assigning a fold only takes comparisons with a few literals.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from touchline.workspace import materialize

_PARTITION_COL = "_slice"
_ROW_ID_COL = "_mark"


@dataclass(frozen=True)
class Strata:
    """Sorted rows that can be split into any number of folds without another pass.

    ``runs`` maps each class, in order of first appearance, to its first row ID and row count in
    each partition.
    """

    rows: DataFrame
    label: str
    runs: Mapping[int, Sequence[tuple[int, int]]]

    def with_folds(self, **fold_counts: int) -> DataFrame:
        """Add a zero-based fold column for each keyword argument, such as ``fold=10``."""
        fold_cols = {
            name: self._fold(num_folds) for name, num_folds in fold_counts.items()
        }
        return self.rows.withColumns(fold_cols).drop(_PARTITION_COL, _ROW_ID_COL)

    def _fold(self, num_folds: int) -> Column:
        if num_folds < 1:
            raise ValueError("the number of folds must be at least 1")
        fold, offset = lit(None).cast("int"), 0
        for label, runs in self.runs.items():
            class_size = sum(length for _, length in runs)
            boundaries = _row_ids_at_ranks(
                runs, list(accumulate(fold_sizes(class_size, offset, num_folds)))
            )
            fold_sql = " + ".join(
                ["0", *(f"int({_ROW_ID_COL} >= {start})" for start in boundaries)]
            )
            fold = when(col(self.label) == label, expr(fold_sql)).otherwise(fold)
            offset += class_size
        return fold


def stratify(
    df: DataFrame, order_by: Sequence[str], label_col: str = "label"
) -> Strata:
    """Sort rows of class 0 or 1 by the unique key ``order_by`` to prepare for fold assignment."""
    indexed_df = materialize(
        df.filter(col(label_col).isin(0, 1))
        .repartitionByRange(*order_by)
        .sortWithinPartitions(label_col, *order_by)
        .withColumns(
            {
                _PARTITION_COL: spark_partition_id(),
                _ROW_ID_COL: monotonically_increasing_id(),
            }
        )
    )
    first_key = struct(*(min_by(name, _ROW_ID_COL) for name in order_by))
    runs_df = indexed_df.groupBy(_PARTITION_COL, label_col).agg(
        first_key, F.min(_ROW_ID_COL), count("*")
    )
    runs: dict[int, list[tuple[int, int]]] = {}
    for _, label, _, start_id, length in sorted(
        runs_df.collect(), key=lambda run: run[2]
    ):
        runs.setdefault(label, []).append((start_id, length))
    return Strata(indexed_df, label_col, runs)


def fold_sizes(class_size: int, offset: int, num_folds: int) -> list[int]:
    """Return the number of rows of one class to assign to each fold.

    The remainder is assigned round-robin, continuing after the ``offset`` rows of previous classes,
    so that fold sizes differ by at most one both overall and per class.
    """
    base_size, remainder = divmod(class_size, num_folds)
    return [
        base_size + ((fold - offset) % num_folds < remainder)
        for fold in range(num_folds)
    ]


def _row_ids_at_ranks(
    runs: Sequence[tuple[int, int]], ranks: Sequence[int]
) -> Iterator[int]:
    offset = 0
    for start_id, length in runs:
        yield from (
            start_id + rank - offset
            for rank in ranks
            if offset <= rank < offset + length
        )
        offset += length
