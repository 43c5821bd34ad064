"""Pipeline that turns raw documents into token IDs for a training data mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. See each underlying operator for how it handles
nulls, empty or very long texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.line_dedup import remove_repeated_runs
from touchline.llm.mixing import apply_mix, plan_mix
from touchline.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    tokenize,
    train_toxicity_model,
)
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.toxicity import drop_toxic
from touchline.workspace import new_temp_path


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on ``sf_dir`` labels. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of 3 lines or 50 words, keeping the first. Rows left empty are retained."""
    return remove_repeated_runs(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID per SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match the source weights. Null counts as a source."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs and round-trip digests for each row. Null text produces no tokens."""
    return tokenize(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{new_temp_path(spark)}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
