"""Deduplicate runs of lines with the winnowing algorithm, using only DataFrame functions.

A window is the shortest run starting at a given line that qualifies for removal: ``min_lines``
lines, or fewer if they contain ``min_words`` words. The line with the smallest hash in each window
is a fingerprint (Schleimer et al., 2003), so all copies of a run containing a window share one.

1. Select fingerprints within each document.
2. Join their positions on the hash, dropping fingerprints that occur only once.
3. Expand each match backwards and forwards into all candidate runs of up to ``min_lines`` lines.
4. Remove each candidate that also occurs at an earlier position. Overlapping candidates together
   cover the whole repeated run.

Candidates are compared by aggregation rather than pairwise, so even a line shared by a third of the
corpus costs one row per occurrence, and a run is detected whichever earlier occurrence it repeats.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.functions.columns import total
from touchline.llm.documents import (
    bind_once,
    document_key,
    with_document_key,
    word_count,
)
from touchline.llm.skew import skew_aware_join
from touchline.operators.joins import broadcast_if_small
from touchline.workspace import materialize

_WHITE_SPACE = " \t\x0b\x0c\r"


@dataclass(frozen=True)
class RunThreshold:
    """A repeated run is removed if it has ``min_lines`` non-blank lines or ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def window(self, lines: Column, start: Column) -> Column:
        """Return the window of lines beginning at ``start``, or null if too little text remains."""

        def add_line(acc: Column, line: Column) -> Column:
            updated = make_counts(acc["lines"] + 1, acc["words"] + line["words"])
            return when(acc["words"] < self.min_words, updated).otherwise(acc)

        def slice_window(acc: Column) -> Column:
            meets_threshold = (acc["lines"] == self.min_lines) | (
                acc["words"] >= self.min_words
            )
            return when(meets_threshold, F.slice(lines, start + 1, acc["lines"]))

        def make_counts(num_lines: Column, num_words: Column) -> Column:
            return struct(
                num_lines.alias("lines"), num_words.cast("long").alias("words")
            )

        lookahead = F.slice(lines, start + 1, self.min_lines)
        return aggregate(lookahead, make_counts(lit(0), lit(0)), add_line, slice_window)


def find_repeated_runs(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return ``removed`` line numbers and ``copied_from`` ids per ``document`` with duplicate runs.

    Lines are split on ``\\n`` and numbered from 0. They are trimmed before comparison, and blank
    lines neither count towards nor interrupt a run. The first occurrence is kept, ordered by id
    (nulls last, ties broken by a hash of the text) and then by line number.
    """
    hashed_docs = materialize(
        documents.select(document_key(), _hash_lines("text").alias("lines"))
    )
    lines = col("lines")

    window_minima = transform(
        lines, lambda _, start: array_min(threshold.window(lines, start))
    )
    fingerprint_indices = array_distinct(array_compact(window_minima.getField("place")))
    fingerprints = transform(
        fingerprint_indices, lambda index: lines[index].dropFields("proof", "words")
    )
    positions = hashed_docs.select("document", inline(fingerprints))
    duplicate_hashes = (
        positions.groupBy("hash").agg(count("*").alias("uses")).filter("uses > 1")
    )
    matches = (
        skew_aware_join(positions, materialize(duplicate_hashes), "hash")
        .groupBy("document")
        .agg(collect_set("place").alias("places"))
    )

    expanded_runs = _expand_to_candidate_runs(lines, col("places"), threshold)
    candidates = materialize(
        hashed_docs.join(matches, "document").select("document", inline(expanded_runs))
    )
    position = struct("document", "first")
    first_occurrences = candidates.groupBy("content").agg(
        count("*").alias("uses"), F.min(position).alias("origin")
    )
    duplicate_runs = skew_aware_join(
        candidates, materialize(first_occurrences.filter("uses > 1")), "content"
    )
    covered_lines = flatten(collect_set(sequence("first", "last")))
    return (
        duplicate_runs.filter(position > col("origin"))
        .groupBy("document")
        .agg(
            sort_array(array_distinct(covered_lines)).alias("removed"),
            sort_array(collect_set("origin.document.doc_id")).alias("copied_from"),
        )
    )


def compute_deduplicated_text(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return each input ``row`` and its ``text`` without the runs from ``find_repeated_runs``.

    ``removed_runs`` holds the first and last line of each removed run, ``removed_lines`` the number
    of lines removed, and ``copied_from`` the ids of the documents where the runs first occurred.

    No rows are dropped: a fully duplicated text becomes empty. Texts without duplicate runs are
    unchanged, including null and empty ones. Duplicate rows are treated as one document and all get
    the same text. Texts are scanned in full regardless of length. Empty input produces empty
    output, and other columns are preserved inside ``row``, whatever their names.
    """
    removals = materialize(find_repeated_runs(documents, threshold))
    removals = broadcast_if_small(
        removals, removals.agg(total(F.size("removed"))).first()[0]
    )
    removed = coalesce("removed", array())

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(sequence(lit(0), F.size(lines) - 1), removed)
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    def find_run_boundaries(offset: int) -> Column:
        return array_except(removed, transform(removed, lambda number: number + offset))

    deduplicated_text = when(
        F.size(removed) > 0, bind_once(split("row.text", "\n"), join_remaining_lines)
    )
    runs = arrays_zip(
        find_run_boundaries(1).alias("first"), find_run_boundaries(-1).alias("last")
    )
    return (
        with_document_key(documents)
        .join(removals, "document", "left")
        .select(
            "row",
            deduplicated_text.otherwise(col("row.text")).alias("text"),
            F.size(removed).cast("long").alias("removed_lines"),
            runs.alias("removed_runs"),
            coalesce("copied_from", array()).alias("copied_from"),
        )
    )


def remove_repeated_runs(
    documents: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Replace ``text`` using ``compute_deduplicated_text``, preserving all rows and columns.

    If an ``n_chars`` column exists, it is recomputed for the texts that changed.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        text_length = length("text").cast(documents.schema["n_chars"].dataType)
        n_chars = when(col("removed_lines") > 0, text_length).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return (
        compute_deduplicated_text(documents, threshold)
        .select(row.alias("row"))
        .select("row.*")
    )


def _hash_lines(text_col: str) -> Column:
    """Return each non-blank line's index (``place``), line ``number``, word count and two hashes.

    ``place`` counts only non-blank lines. ``hash`` is used to select and join fingerprints, and
    ``proof`` is an independent hash that guards against collisions between candidate runs.
    """

    def trim_and_number(line: Column, number: Column) -> Column:
        return struct(
            btrim(line, lit(_WHITE_SPACE)).alias("text"), number.alias("number")
        )

    def hash_line(line: Column, index: Column) -> Column:
        return struct(
            xxhash64(line["text"]).alias("hash"),
            index.alias("place"),
            line["number"].alias("number"),
            xxhash64(lit(1), line["text"]).alias("proof"),
            word_count(line["text"]).alias("words"),
        )

    lines = transform(split(text_col, "\n"), trim_and_number)
    return transform(F.filter(lines, lambda line: line["text"] != ""), hash_line)


def _expand_to_candidate_runs(
    lines: Column, indices: Column, threshold: RunThreshold
) -> Column:
    """Expand each index both ways into every run of up to ``min_lines`` that contains a window.

    A run is represented by its ``first`` and ``last`` line and the hashes of its ``content``.
    """

    def get_runs_of_size(size: int) -> Column:
        start_ranges = transform(
            indices, lambda index: sequence(index - size + 1, index)
        )
        starts = array_distinct(flatten(start_ranges))
        valid_starts = F.filter(
            starts, lambda start: start.between(0, F.size(lines) - size)
        )
        return transform(valid_starts, lambda start: F.slice(lines, start + 1, size))

    def summarize_run(run: Column) -> Column:
        content_hashes = (xxhash64(run[name]).alias(name) for name in ("hash", "proof"))
        return struct(
            array_min(run["number"]).alias("first"),
            array_max(run["number"]).alias("last"),
            struct(*content_hashes).alias("content"),
        )

    runs = concat(*map(get_runs_of_size, range(1, threshold.min_lines + 1)))
    eligible_runs = F.filter(runs, lambda run: isnotnull(threshold.window(run, lit(0))))
    return transform(eligible_runs, summarize_run)
