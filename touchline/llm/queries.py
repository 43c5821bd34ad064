"""Queries that run each operator with its production settings on a full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, format_string, lit, sha2, size

from touchline.functions.frames import create_local_dataframe
from touchline.llm.bpe import Tokenizer
from touchline.llm.chat import format_windows, digest_windows
from touchline.llm.embedding_dedup import find_near_duplicates
from touchline.llm.licenses import scan_licenses
from touchline.llm.line_dedup import compute_deduplicated_text
from touchline.llm.mixing import cyclic_weights, plan_mix
from touchline.llm.simhash import near_duplicate_groups
from touchline.llm.top_k import build_index, search
from touchline.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity
from touchline.llm.url_filter import RULES, apply_url_rules
from touchline.llm.vectors import quantize

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])

SITE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]

# Embeddings whose id is a multiple of this value are used as query vectors.
QUERY_SPACING = 50
MATCHES = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from the input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a row's id is in the 20% held-out test split; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def tokenize(documents: DataFrame) -> DataFrame:
    """Return each row's ``token_ids``, with SHA-256 digests of the ids and the decoded bytes."""
    tokenized = documents.select(
        "doc_id", Tokenizer.load().round_trip("text").alias("both")
    )
    serialized_ids = array_join(col("both.ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        size("both.ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
        col("both.ids").alias("token_ids"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into windows by BPE token count, then digest each from its windows."""
    return digest_windows(format_windows(turns, Tokenizer.load().count))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with their offsets."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product, in steps of 1/256, for every query."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = embeddings.select("vec_id", quantize("embedding").alias("embedding"))
    return search(
        build_index(quantized),
        quantized.filter(col("vec_id") % QUERY_SPACING == 0),
        MATCHES,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document (``taken``), with source weights cycling 1, 2, 3."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    size_cols = "size", "source_size", "target", sampled_words
    return plan.select("document.doc_id", *size_cols, "source", "copies")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "document.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the runs of lines that were removed."""
    deduplicated = compute_deduplicated_text(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "row.doc_id", "text", "removed_lines", "removed_runs", "copied_from"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the site allow/block rules to each page. Pages that match no rule are allowed."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        create_local_dataframe(spark, SITE_RULES, RULES),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    return tokenize(read_corpus_table(spark, data_dir, "documents")).drop("token_ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links (cosine >= 0.9) and group, with the audited recall."""
    result = find_near_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
    recall = None if result.recall is None else round(result.recall, 6)
    return result.groups.withColumn("audited_recall", lit(recall).cast("double"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans and whether its label was held out."""
    assessment = train_toxicity_model(spark, data_dir).assess("text").alias("found")
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", assessment)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "found.score",
            (col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            "found.spans",
        )
    )
