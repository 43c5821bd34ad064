"""Test data builders and single-machine reference helpers for the corpus operators."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.functions.frames import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document row count uses first fingerprint copies size target lines removed group found rank"
    " id score token rule host tokens conversation shard component stays both"
).split()


def table(spark, rows, schema=DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a DataFrame from ``rows`` with extra columns to test for name collisions."""
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    return create_local_dataframe(spark, rows, schema).withColumns(extra_columns)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_sql(data_dir: str, name: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words. Texts from different seeds are unlikely to share long sequences."""
    choices = random.Random(seed).choices
    syllables = ["ka", "lo", "mi", "nu", "re", "si"]
    return " ".join("".join(choices(syllables, k=3)) for _ in range(num_words))


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
