"""An ordinal quality classifier trained on hashed text features.

All grades share one weight per feature, and ordered thresholds map the resulting score to a grade. Each document
gets an expected grade for ranking, and the probability of reaching a given grade for filtering.
"""

from __future__ import annotations

import json
import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.corpus import split_batches, select_content_bytes, text_or_empty
from skyledger.llm.ordinal import SparseRows, fit_cumulative_link
from skyledger.storage.files import StoragePath
from skyledger.storage.scratch import materialized

MAX_EXAMPLES = 20_000
MAX_FEATURES = 2048
L1_PENALTY = 0.03

_PUNCTUATION = string.punctuation.encode()
# A word shape drops lowercase letters and maps uppercase letters to "A" and digits to "9".
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(), b"A" * 26 + b"9" * 10
)
_WORD_SHAPE_IGNORED_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
# Prefix lengths used to approximate a word's stem, so that rare inflections share a feature.
_STEM_BYTES = (5, 7)
# Ratio features are scaled to between 0 and this value.
_SHARE_SCALE = 4.0
# Length normalization: a word has value 1 in a text of this length, and less in longer texts, where it may occur by chance.
_TYPICAL_WORDS = 200
# Smoothing term added to ratio denominators, so that one unusual word does not dominate a short text's score.
_PRIOR_WORDS = 20


def hashed_features(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit hashes and the values of a text's features.

    The features are the distinct words and stems, the ratio of each word shape, and the ratios of repeated
    words and bigrams. A stem's value grows with its number of distinct forms, since one form may be incidental
    but several indicate a topic. The kind and amount of whitespace between words is ignored.
    """
    words = content.lower().translate(None, _PUNCTUATION).split()
    shapes = Counter(
        b" ".join(content.split())
        .translate(_WORD_SHAPE_TABLE, _WORD_SHAPE_IGNORED_BYTES)
        .split(b" ")
    )
    num_bigrams = max(len(words) - 1, 0)
    smoothed_total = shapes.total() + _PRIOR_WORDS
    ratios = {
        b"shape " + shape: count / smoothed_total for shape, count in shapes.items()
    }
    ratios[b"no words"] = not words
    ratios[b"repeated words"] = sum(map(operator.eq, words, words[1:])) / (
        num_bigrams + _PRIOR_WORDS
    )
    ratios[b"repeated pairs"] = (num_bigrams - len(set(zip(words, words[1:])))) / (
        num_bigrams + _PRIOR_WORDS
    )

    distinct_words = set(words)
    stems = Counter(
        [
            word[:size] + b"-"
            for size in _STEM_BYTES
            for word in distinct_words
            if len(word) > size
        ]
    )
    names = [*ratios, *distinct_words, *stems]
    values = np.full(
        len(names),
        math.sqrt(_TYPICAL_WORDS / max(len(words), _PRIOR_WORDS)),
        np.float32,
    )
    values[: len(ratios)] = [
        _SHARE_SCALE * math.sqrt(ratio) for ratio in ratios.values()
    ]
    values[len(names) - len(stems) :] *= 1 + np.log(
        np.fromiter(stems.values(), np.float32, len(stems))
    )
    hashes = np.fromiter(map(crc32, names), np.int64, len(names))
    order = np.argsort(hashes, kind="stable")
    return hashes[order], values[order]


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the sorted ``hashes`` of the selected features, their ``weights`` and the grade ``thresholds``."""

    hashes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        num_grades: int,
        max_examples: int = MAX_EXAMPLES,
        max_features: int = MAX_FEATURES,
        penalty: float = L1_PENALTY,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityModel:
        """Train on ``ratings``, which has a ``doc_id`` and a ``grade`` from 0 to ``num_grades - 1``.

        The training sample is the ``max_examples`` rated documents with the lowest id hashes. Features are
        ranked in Spark by how well they separate grades, and only the top ``max_features`` are collected and
        fitted; weaker features get a larger penalty.

        Ratings that are null, out of range or have no matching document are ignored. If a document has several
        ratings, the lowest is used. With no valid ratings, the model assigns every text the highest grade.
        """
        if num_grades < 2:
            raise ValueError(f"There must be at least two grades, not {num_grades}")
        with materialized(
            _build_training_examples(
                select_content_bytes(docs, id_column, text_column),
                ratings,
                num_grades,
                max_examples,
            )
        ) as examples:
            hashes, z_scores = _select_top_features(examples, max_features)
            matrix, grades = _collect_feature_matrix(examples, hashes)
        if not len(grades):
            return cls(hashes, np.zeros(0), np.arange(1.0 - num_grades, 0) - 20)
        # Adaptive lasso (Zou, 2006): the penalty rises steeply as a feature's z-score approaches the noise level.
        return cls(
            hashes,
            *fit_cumulative_link(
                matrix, grades, num_grades, penalty * (1 + (8 / z_scores) ** 6)
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        return cls(
            **{
                name: np.array(values)
                for name, values in json.loads(
                    StoragePath(spark, path).read_text()
                ).items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        StoragePath(spark, path).publish_text(
            json.dumps({name: array.tolist() for name, array in vars(self).items()})
        )

    def grade(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``score``, ``expected_grade``, median ``grade``, ``tail_probability`` and ``kept``.

        The tail probability is P(grade >= ``min_grade``), where ``min_grade`` defaults to the highest grade. A
        row is marked as kept if this is at least ``min_probability``. Rows are scored independently on their full
        text, so there is no shuffle, and duplicate rows and null ids are preserved. A null text is scored as empty.
        """
        scored = docs.select(
            F.col(id_column).alias("doc_id"), self._score(text_column).alias("score")
        )
        tail_probs = [
            self._tail(F.col("score"), grade + 1)
            for grade in range(len(self.thresholds))
        ]
        min_grade_prob = self._tail(F.col("score"), min_grade)
        return scored.select(
            "*",
            sum(tail_probs).alias("expected_grade"),
            sum((prob >= 0.5).cast("int") for prob in tail_probs).alias("grade"),
            min_grade_prob.alias("tail_probability"),
            (min_grade_prob >= min_probability).alias("kept"),
        )

    def select(
        self,
        docs: DataFrame,
        min_grade: int | None = None,
        min_probability: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Filter ``docs`` to the rows that ``grade`` marks as kept, preserving all columns."""
        return docs.filter(
            self._tail(self._score(text_column), min_grade) >= min_probability
        )

    def score_text(self, content: bytes) -> float:
        hashes, values = hashed_features(content)
        is_known, columns = _look_up_hashes(self.hashes, hashes)
        return float(values[is_known] @ self.weights[columns])

    def _score(self, text_column: str) -> Column:
        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                (self.score_text(text.as_py()) for text in texts), pa.float64()
            )

        return score(text_or_empty(text_column).cast("binary"))

    def _tail(self, score: Column, min_grade: int | None) -> Column:
        grade = len(self.thresholds) if min_grade is None else min_grade
        if not 1 <= grade <= len(self.thresholds):
            raise ValueError(
                f"min_grade must be from 1 to {len(self.thresholds)}, not {grade}"
            )
        return 1 / (1 + F.exp(float(self.thresholds[grade - 1]) - score))


def _build_training_examples(
    texts: DataFrame, ratings: DataFrame, num_grades: int, max_examples: int
) -> DataFrame:
    """Sample rated documents and return their ``doc_id``, ``grade``, feature ``hashes`` and ``values``."""
    valid_ratings = ratings.filter(F.col("grade").between(0, num_grades - 1))
    doc_grades = valid_ratings.groupBy("doc_id").agg(
        F.min("grade").cast("int").alias("grade")
    )
    matched_grades = doc_grades.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = matched_grades.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, values = zip(*map(hashed_features, batch["content"].to_pylist()))
            columns = {"hashes": pa.array(hashes), "values": pa.array(values)}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "grade": batch["grade"]} | columns
            )

    schema = "doc_id bigint, grade int, hashes array<bigint>, values array<float>"
    return texts.join(F.broadcast(sample), "doc_id").mapInArrow(
        extract_features, schema
    )


def _select_top_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features that best separate a grade from all higher ones, and their z-scores."""
    grade_counts = dict(examples.groupBy("grade").count().collect())
    z_scores = []
    for grade in sorted(grade_counts)[:-1]:
        num_compared = sum(
            count for other_grade, count in grade_counts.items() if other_grade >= grade
        )
        base_rate = grade_counts[grade] / num_compared
        value = F.when(F.col("grade") >= grade, F.col("values").cast("double"))
        excess = F.sum(value * ((F.col("grade") == grade).cast("int") - base_rate))
        sum_of_squares = F.sum(value * value) - F.sum(value) ** 2 / num_compared + 1
        z_scores.append(
            F.abs(excess) / F.sqrt(sum_of_squares * base_rate * (1 - base_rate))
        )
    features = examples.select("grade", F.inline(F.arrays_zip("hashes", "values")))
    max_z_score = F.round(F.array_max(F.array(F.lit(0.0), *z_scores)), 6)
    candidates = (
        features.groupBy("hashes")
        .agg(max_z_score.alias("strength"))
        .filter("strength > 1")
    )
    top_features = sorted(
        candidates.orderBy(F.desc("strength"), "hashes").limit(max_features).collect()
    )
    return np.array([row.hashes for row in top_features], np.int64), np.array(
        [row.strength for row in top_features]
    )


def _collect_feature_matrix(
    examples: DataFrame, hashes: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Collect the sample as a sparse matrix of the selected features, one row per document, along with its grades."""

    def filter_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            is_known, columns = _look_up_hashes(
                hashes, pc.list_flatten(batch["hashes"]).to_numpy()
            )
            rows = pc.list_parent_indices(batch["hashes"]).to_numpy()[is_known]
            offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            flat_arrays = {
                "columns": columns.astype(np.int32),
                "values": pc.list_flatten(batch["values"]).filter(is_known),
            }
            list_arrays = {
                name: pa.ListArray.from_arrays(offsets, array)
                for name, array in flat_arrays.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "grade": batch["grade"]} | list_arrays
            )

    filtered = examples.mapInArrow(
        filter_features,
        "doc_id bigint, grade int, columns array<int>, values array<float>",
    )
    table = filtered.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    return (
        SparseRows(
            rows, columns.astype(np.int64), values, (table.num_rows, len(hashes))
        ),
        table["grade"].to_numpy(),
    )


def _look_up_hashes(
    known_hashes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``hashes`` found in the sorted ``known_hashes``, and their indices in that array."""
    indices = np.searchsorted(known_hashes, hashes)
    is_known = np.append(known_hashes, -1)[indices] == hashes
    return is_known, indices[is_known]
