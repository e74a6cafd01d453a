"""Corpus queries over a data directory containing ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.arrays import make_struct
from skyledger.llm import recipe
from skyledger.llm.corpus import word_count
from skyledger.llm.embedding_dedup import find_similar_vectors
from skyledger.llm.exact_dedup import find_exact_duplicates
from skyledger.llm.html_extraction import extract_main_text
from skyledger.llm.length_buckets import shuffle_within_buckets
from skyledger.llm.license_scan import scan_licenses
from skyledger.llm.license_templates import BASE_PHRASES
from skyledger.llm.recipe import read_corpus_table, read_documents
from skyledger.llm.secret_scan import RULES, scan_secrets
from skyledger.llm.simhash import find_near_duplicates
from skyledger.llm.token_shards import read_segments, write_shards
from skyledger.llm.tokens import Vocabulary
from skyledger.operators.rows import repartition_small_scan
from skyledger.storage.scratch import materialize, scratch_path


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages")).select(
            "page_id", "url", "html"
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences of power-of-two length, numbered in training order and without token ids."""
    return shuffle_within_buckets(
        recipe.pack_documents(read_documents(spark, data_dir)).drop("ids")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document kept by exact deduplication."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, treating the document as a repository and its source as the owner.

    Base rule spans cover the full match, so the span of an assignment starts at its keyword.
    """
    scanned = scan_secrets(
        read_documents(spark, data_dir), F.col("doc_id"), F.col("source")
    )
    base_kinds = [rule.kind for rule in RULES if rule.base]
    kinds = F.lit([rule.kind for rule in RULES])

    def filter_findings(field: str, *values: object) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = F.when(kind.isin(base_kinds), finding["match_start"]).otherwise(
            finding["start"]
        )
        text = F.concat_ws(":", kind, start, finding["end"])
        return make_struct(start=start, rule=F.array_position(kinds, kind), text=text)

    def format_spans(findings: Column) -> Column:
        return F.array_join(F.sort_array(F.transform(findings, to_span))["text"], ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(filter_findings("reported", True)).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example")).alias("example_spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at a cosine similarity of at least 0.95, and its duplicate group."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license matches: base phrase positions and the labels of all matched templates."""
    base_spans = F.filter("spans", lambda span: span["template"] < len(BASE_PHRASES))

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans["start"]).alias("first_word"),
        F.array_max(base_spans["start"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary shards, and return each segment with a checksum of its stored token ids."""
    path = scratch_path(spark, "token-shards")
    write_shards(read_documents(spark, data_dir), path, Vocabulary.from_file())
    return (
        read_segments(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and its probability of being clean."""
    return recipe.train_quality_model(spark, data_dir).grade(
        read_documents(spark, data_dir)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix."""
    docs = read_documents(spark, data_dir)
    word_counts = materialize(
        docs.select("doc_id", "source", word_count("text").alias("words"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = recipe.build_default_mix_plan(word_counts, F.col("words"))
    return plan.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "doc.source",
        "copies",
    )
