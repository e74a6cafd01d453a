"""License text detection by diagonal voting, as used in sequence alignment (Wilbur and Lipman, 1983).

Each word n-gram of a document is joined to its occurrences in the templates. A hit votes for its *diagonal*,
the word position at which the template would start. A verbatim match puts all its votes on one diagonal, while
an inserted or deleted word shifts the remaining votes to an adjacent one. The scan uses only Spark SQL
expressions, and only the hits are shuffled.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.corpus import text_or_empty
from skyledger.llm.license_templates import TEMPLATES, LicenseTemplate
from skyledger.storage.scratch import materialize

NGRAM_SIZE = 3
MAX_DRIFT = 8
# Broadcast the template n-grams up to this total template length; above it, use a shuffle join.
MAX_BROADCAST_CHARS = 2_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_words(text: Column) -> Column:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing only A to Z."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and verified ``spans``, with the spans sorted by start position.

    A span has a ``start`` and exclusive ``end`` (zero-based word offsets), its ``template`` index, the
    template's ``label``, and a ``score``: the number of template words matched in order, divided by the greater
    of the template and span lengths. Diagonals at most ``max_drift`` words apart are merged into one span, unless
    the template requires an exact match. A template shorter than ``ngram_size`` is treated as a single n-gram.

    Texts are never truncated, and a null or empty text has no words and no spans. Duplicate rows and rows with
    a null id each get their own spans. Empty input produces empty output.
    """
    template_ngrams = _build_template_ngrams(
        docs.sparkSession, templates, ngram_size, max_drift
    )
    widths = sorted(template_ngrams.agg(F.collect_set("width")).first()[0]) or [
        ngram_size
    ]
    if sum(len(template.text) for template in templates) <= MAX_BROADCAST_CHARS:
        template_ngrams = F.broadcast(template_ngrams)

    # Keep each row's first n-gram even if it has no hit, so the same pass also yields every row's word count.
    joined = _build_text_ngrams(docs, widths, id_column, text_column).join(
        template_ngrams, "gram_hash", "left"
    )
    joined = joined.filter(F.col("is_first") | F.col("template").isNotNull())
    words_match = F.slice(
        F.array(*(f"word_{i}" for i in range(widths[-1]))), 1, F.col("width")
    ) == F.col("gram")
    hits = materialize(
        joined.select(
            F.struct("doc_id", "text_hash").alias("row"),
            *(
                "n_words",
                "is_first",
                "position",
                "template",
                "label",
                "length",
                "min_score",
                "drift",
                "width",
                "place",
            ),
            words_match.alias("is_hit"),
        )
    )

    spans = _verify_bands(
        _merge_diagonals(_aggregate_diagonal_votes(hits.filter("is_hit")))
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "template", "label", "score"))
    )
    all_docs = hits.filter("is_first").select("row", "n_words")
    all_docs = all_docs.join(
        spans.groupBy("row").agg(sorted_spans.alias("spans")), "row", "left"
    )
    return all_docs.select(
        "row.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _build_template_ngrams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_drift: int,
) -> DataFrame:
    """Return one row per n-gram (``gram``) of each ``template``, with its offset (``place``) and hash."""
    labels, texts, min_scores = zip(*templates)
    template_array = F.arrays_zip(
        F.lit(list(labels)).alias("label"),
        F.lit(list(texts)).alias("text"),
        F.lit(list(map(float, min_scores))).alias("min_score"),
    )
    template_rows = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "given")
    )
    template_rows = template_rows.select(
        "template",
        "given.label",
        "given.min_score",
        tokenize_words(F.col("given.text")).alias("words"),
    )
    length = F.size("words")
    with_lengths = template_rows.filter(length > 0).withColumns(
        {
            "length": length,
            "width": F.least(length, F.lit(ngram_size)),
            # Keep the drift below the template length so back-to-back matches remain separate spans.
            "drift": F.when(
                F.col("min_score") < 1, F.least(F.floor(length / 3), F.lit(max_drift))
            ).otherwise(0),
        }
    )
    ngrams = with_lengths.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    )
    ngrams = ngrams.withColumn(
        "gram", F.slice("words", F.col("place") + 1, F.col("width"))
    ).drop("words")
    return ngrams.withColumn("gram_hash", F.xxhash64("gram"))


def _build_text_ngrams(
    docs: DataFrame, widths: Sequence[int], id_column: str, text_column: str
) -> DataFrame:
    """Return the n-gram hash and words for each ``position`` and width, with at least one row per document."""
    text = text_or_empty(text_column)
    key_columns = F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("text_hash")
    tokenized = docs.select(*key_columns, tokenize_words(text).alias("words"))
    word_columns = [f"word_{i}" for i in range(widths[-1])]
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(name)
        for i, name in enumerate(word_columns)
    )
    windows = tokenized.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("bigint").alias("n_words"),
        F.arrays_zip(*shifted).alias("windows"),
    ).select(
        "doc_id",
        "text_hash",
        "n_words",
        F.posexplode_outer("windows").alias("position", "window"),
    )
    windows = windows.select("doc_id", "text_hash", "n_words", "position", "window.*")
    # Spark hashes an array the same way as its elements passed separately, so these match the template hashes.
    hashes = F.array(*(F.xxhash64(*word_columns[:width]) for width in widths))
    ngrams = windows.select("*", F.posexplode(hashes).alias("which", "gram_hash"))
    return ngrams.withColumn(
        "is_first", F.expr("which = 0 AND coalesce(position, 0) = 0")
    )


def _aggregate_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Collect the template offsets (``places``) that voted for each diagonal, at most one per template word."""
    diagonal = (F.col("position") - F.col("place")).cast("bigint").alias("diagonal")
    diagonals = hits.groupBy(
        "row", "template", "label", "length", "min_score", "drift", "width", diagonal
    )
    return diagonals.agg(F.collect_set("place").alias("places"))


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into one row per band, with its ``hits`` sorted by text position."""
    window = Window.partitionBy("row", "template").orderBy("diagonal")
    in_same_band = F.col("diagonal") - F.lag("diagonal").over(window) <= F.col("drift")
    banded = votes.withColumn("opens", F.when(in_same_band, 0).otherwise(1)).withColumn(
        "band", F.sum("opens").over(window)
    )
    hits = F.transform(
        "places",
        lambda offset: F.struct(
            (F.col("diagonal") + offset).alias("position"), offset.alias("place")
        ),
    )
    bands = banded.groupBy(
        "row", "template", "label", "length", "min_score", "width", "band"
    )
    return bands.agg(F.sort_array(F.flatten(F.collect_list(hits))).alias("hits"))


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Keep the bands that reach ``min_score``, counting only hits that advance in both text and template."""

    def make_state(
        position: Column, template_offset: Column, matched_words: Column
    ) -> Column:
        return F.struct(
            position.alias("position"),
            template_offset.alias("place"),
            matched_words.cast("bigint").alias("words"),
        )

    def extend_alignment(acc: Column, hit: Column) -> Column:
        added_words = F.least(
            hit["position"] - acc["position"],
            hit["place"] - acc["place"],
            F.col("width"),
        )
        return F.when(
            added_words > 0,
            make_state(hit["position"], hit["place"], acc["words"] + added_words),
        ).otherwise(acc)

    first_hit = F.col("hits")[0]
    initial_state = make_state(
        first_hit["position"], first_hit["place"], F.col("width")
    )
    aligned = bands.withColumn(
        "last", F.aggregate("hits", initial_state, extend_alignment)
    )
    spans = aligned.withColumns(
        {"start": first_hit["position"], "end": F.col("last.position") + F.col("width")}
    )
    score = F.col("last.words") / F.greatest("length", F.col("end") - F.col("start"))
    return spans.withColumn("score", score).filter(F.col("score") >= F.col("min_score"))
