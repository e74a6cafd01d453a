"""Configuration shared by the corpus queries and the corpus pipeline: quality grades, source weights and packing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.length_buckets import decompose_documents, assign_length_buckets
from skyledger.llm.mixing import assign_cyclic_weights, plan_mix
from skyledger.llm.quality import QualityModel
from skyledger.llm.tokens import Vocabulary
from skyledger.operators.rows import repartition_small_scan
from skyledger.sources.tables import table_path

JUNK, TOXIC, CLEAN = GRADES = range(3)
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to process the texts in parallel."""
    return repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a ``grade``: junk, well-formed but toxic, or clean; null if unknown."""
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = F.when(quality == 0, JUNK).when(
        quality == 1, F.when(toxic == 1, TOXIC).when(toxic == 0, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``."""
    grades = labels_to_grades(read_corpus_table(spark, data_dir, "labels"))
    return QualityModel.fit(read_documents(spark, data_dir), grades, len(GRADES))


def build_default_mix_plan(docs: DataFrame, size: Column) -> DataFrame:
    """Plan a mix of 150% of the corpus, with source weights cycling through 5, 2 and 1 and at most 2x upsampling."""
    return plan_mix(docs, size, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 1024 tokens, each with its token ``ids`` and their checksum."""
    sequences = assign_length_buckets(
        decompose_documents(docs, Vocabulary.from_file())
    ).withColumn("ids_crc32", F.crc32("ids"))
    return sequences.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
        "ids",
    )
