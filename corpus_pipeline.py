"""Turn raw documents into training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except
the last preserve the input columns, whatever their names. Every stage treats null text as an empty string,
processes text of any length without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import recipe
from skyledger.llm.corpus import word_count
from skyledger.llm.exact_dedup import drop_exact_duplicates
from skyledger.llm.mixing import apply_mix_plan
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.storage.scratch import materialize


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely junk or toxic than clean.

    The classifier is trained on the labels in ``sf_dir``; without labels, no rows are dropped. It uses only
    the text, so duplicate rows and rows with a null id are classified like any other.
    """
    return recipe.train_quality_model(spark, sf_dir).select(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id. Rows with a null id are dropped."""
    return drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Clusters use a Hamming distance of at most 4 on SimHashes of 4-word shingles. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, preserving its id, to reach its source's target. Null counts as a source."""
    return apply_mix_plan(recipe.build_default_mix_plan(docs, word_count("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document, including duplicates, into sequences whose lengths are powers of two."""
    return recipe.pack_documents(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", keep_distinct),
    ("simhash_near_dedup", keep_dissimilar),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = recipe.read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
