"""Small edge-case corpora and helpers for the corpus tests."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "content size count key bucket kept score grade start length ids row doc draw slice fingerprint node words "
    "matches owner repository copies target quota keep_id component_id"
).split()


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu ré so ti vu wy zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "One two  three\nfour five", "b"),
    (4, "One two  three\nfour five", "b"),
    (5, "One two three four\tfive", ""),
    (6, "İstanbul K\u212a 🙂 e\u0301\u00a0x\u2028y \x00 <|endoftext|>", "b"),
    (-(2**63), "short", "c"),
    (2**63 - 1, generate_text(70_000), "c"),
    (None, "a row without an id", "a"),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) or (doc_id, text, source) rows, with extra columns to test name collisions."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    df = spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("in the way")))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def components_of(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def run_corpus_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against the documents in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        result = connection.sql(statement)
        return result.columns, result.fetchall()
