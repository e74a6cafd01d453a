import numpy as np
import pytest

from skyledger.llm import queries, recipe
from skyledger.llm.ordinal import SparseRows, fit_cumulative_link
from skyledger.llm.quality import QualityModel, hashed_features
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = SparseRows(
        *np.nonzero(features), features.ravel(), features.shape
    )
    fitted_params = fit_cumulative_link(sparse_features, grades, 4, np.ones(3))
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.06
    )


def test_hashed_features_ignore_whitespace_differences():
    original = hashed_features(b"One two, 3 four")
    respaced = hashed_features(b" One  two,\r\n\r\n3\tfour\n")
    assert np.array_equal(original, respaced)


def test_predicts_grades_of_held_out_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df = recipe.read_corpus_table(spark, data_dir, "documents")
    ratings_df = recipe.labels_to_grades(
        recipe.read_corpus_table(spark, data_dir, "labels")
    )
    model = QualityModel.fit(
        docs_df, ratings_df.filter("doc_id % 3 > 0"), len(recipe.GRADES)
    )
    true_grades = dict(ratings_df.filter("doc_id % 3 = 0").collect())
    predictions = [
        row
        for row in model.grade(docs_df.filter("doc_id % 3 = 0")).collect()
        if row.doc_id in true_grades
    ]

    def mean_for_grade(column: str, grade: int) -> float:
        return np.mean(
            [row[column] for row in predictions if true_grades[row.doc_id] == grade]
        )

    assert (
        mean_for_grade("kept", recipe.CLEAN) > 0.99
        and mean_for_grade("kept", recipe.TOXIC) < 0.05
        and mean_for_grade("kept", recipe.JUNK) < 0.05
    )
    assert [
        mean_for_grade("expected_grade", grade) for grade in recipe.GRADES
    ] == pytest.approx(list(recipe.GRADES), abs=0.25)


def test_rejects_unseen_spam_stem_variants_but_tolerates_one_in_long_text(spark):
    def generate_spam_text(num_words: int, num_variants: int, seed: int) -> str:
        return " ".join(
            [
                generate_text(num_words, seed),
                *(
                    f"spamm{generate_text(3, seed + n).replace(' ', '')}"
                    for n in range(num_variants)
                ),
            ]
        )

    rows = [
        (doc_id, generate_spam_text(100, 4 * (doc_id % 2), 10 * doc_id))
        for doc_id in range(80)
    ]
    ratings_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows], RATINGS_SCHEMA
    )
    unseen_df = create_documents_df(
        spark,
        [
            (1, generate_spam_text(100, 4, 5000)),
            (2, generate_spam_text(3000, 1, 6000)),
            (3, generate_spam_text(100, 0, 7000)),
        ],
    )
    selected_df = QualityModel.fit(
        create_documents_df(spark, rows), ratings_df, 2
    ).select(unseen_df)
    assert_same_rows(selected_df.select("doc_id"), [(2,), (3,)])


def test_sample_grades_are_consistent_with_scores(spark, sample_dir):
    rows = queries.quality_grades(spark, sample_dir).orderBy("score").collect()
    assert len(rows) == recipe.read_corpus_table(spark, sample_dir, "documents").count()
    for column in ("expected_grade", "grade", "kept"):
        assert [row[column] for row in rows] == sorted(row[column] for row in rows)
    assert all(
        row.kept == (row.tail_probability >= 0.5) == (row.grade == recipe.CLEAN)
        for row in rows
    )


def test_fit_save_and_load_with_edge_case_rows_and_ratings(spark, tmp_path):
    rows = [
        (doc_id, generate_text(40, doc_id) + " spam" * (doc_id % 2))
        for doc_id in range(100, 160)
    ]
    ratings = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows]
    ratings += [(101, 1), (1, None), (4, 1), (5, 9), (None, 0), (777, 0)]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    fitted_model = QualityModel.fit(
        docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA), 2, max_examples=50
    )
    fitted_model.save(spark, f"{tmp_path}/model.json")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model.json")

    predictions = loaded_model.grade(docs_df).collect()
    selected_df = loaded_model.select(docs_df)
    assert len(predictions) == docs_df.count() and all(
        0 <= row.tail_probability <= 1 for row in predictions
    )
    assert all(
        row.kept == (row.doc_id % 2 == 0)
        for row in predictions
        if row.doc_id in range(100, 160)
    )
    assert selected_df.schema == docs_df.schema
    assert_same_rows(
        selected_df.select("doc_id"), [(row.doc_id,) for row in predictions if row.kept]
    )


@pytest.mark.parametrize(
    "ratings", [[], [(4, 2), (5, 2)]], ids=["no rating", "one grade"]
)
def test_keeps_all_documents_when_trained_without_negative_examples(spark, ratings):
    model = QualityModel.fit(
        create_documents_df(spark, EDGE_CASE_ROWS),
        spark.createDataFrame(ratings, RATINGS_SCHEMA),
        3,
    )
    assert model.select(create_documents_df(spark, EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )
    assert model.grade(create_documents_df(spark, [])).collect() == []
