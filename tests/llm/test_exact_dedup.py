import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger import sql
from skyledger.llm import queries
from skyledger.llm.exact_dedup import (
    BucketDirectory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from skyledger.session import changed_settings
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    run_corpus_sql,
)

ROWS_WITH_DUPLICATES = [
    (doc_id, generate_text(30, doc_id % 150)) for doc_id in range(400)
]


def compute_expected_dedup_rows(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    columns, expected = run_corpus_sql(
        sql.render_statement("exact_duplicates"), sample_dir
    )
    actual_df = queries.exact_duplicates(spark, sample_dir)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, rows)),
        compute_expected_dedup_rows(rows),
    )


def test_hash_collisions_are_resolved_by_comparing_content(spark):
    assert_same_rows(
        find_exact_duplicates(
            create_documents_df(spark, ROWS_WITH_DUPLICATES), key_bits=2
        ),
        compute_expected_dedup_rows(ROWS_WITH_DUPLICATES),
    )


def test_splits_only_overfull_buckets_and_doubles_directory():
    directory = BucketDirectory()
    directory.split_overfull(np.array([1, 1, 1, 1, 2, 2, 9, 9]), capacity=5)
    assert sorted(directory.buckets) == [(0b0, 1), (0b10, 2), (0b110, 3), (0b111, 3)]
    assert (
        directory.slots.tolist()
        == BucketDirectory(directory.buckets).slots.tolist()
        == [0, 0, 0, 0, 1, 1, 2, 3]
    )


def test_incremental_build_grows_index_and_preserves_canonical_documents(
    spark, tmp_path
):
    initial_index = HashIndex.build(
        create_documents_df(spark, ROWS_WITH_DUPLICATES[100:140]),
        str(tmp_path / "first"),
        bucket_bytes=10_000,
    )
    new_docs_df = create_documents_df(
        spark, [*ROWS_WITH_DUPLICATES[:100], (-1, generate_text(30, 120))]
    )
    updated_index = HashIndex.build(
        new_docs_df,
        str(tmp_path / "second"),
        earlier=initial_index,
        bucket_bytes=10_000,
    )

    assert len(updated_index.directory().buckets) > len(
        initial_index.directory().buckets
    )
    assert updated_index.entries().count() == 140
    bucket_sizes_df = (
        updated_index.entries()
        .groupBy("bucket")
        .agg(F.sum(F.length("content")).alias("bytes"))
    )
    assert bucket_sizes_df.filter("bytes > 10000").isEmpty()
    assert [
        tuple(row)[:3] for row in updated_index.verdicts().filter("NOT kept").collect()
    ] == [(-1, 120, 2)]


def test_skewed_duplicates_are_distributed_across_buckets(spark, tmp_path):
    rows = [
        (doc_id, "the same" if doc_id % 2 else f"text {doc_id}")
        for doc_id in range(6000)
    ]
    index = HashIndex.build(
        create_documents_df(spark, rows), str(tmp_path), bucket_bytes=200_000
    )
    bucket_row_counts = [
        row["count"]
        for row in spark.read.parquet(str(tmp_path / "buckets"))
        .groupBy("bucket")
        .count()
        .collect()
    ]
    assert len(bucket_row_counts) >= 8 and max(bucket_row_counts) < 1200
    assert_same_rows(index.verdicts(), compute_expected_dedup_rows(rows))


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -(2**63),
        1,
        3,
        4,
        6,
        2**63 - 1,
    ]


@pytest.mark.parametrize("threshold", ["10MB", -1], ids=["broadcast", "shuffled"])
def test_distinct_texts_with_same_doc_id_are_each_kept_once(spark, threshold):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "c"),
        (3, "d"),
        (4, "d"),
        (5, "e"),
        *[(6, "f  g"), (6, "f g")] * 400,
    ]
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        input_dfs = (
            create_documents_df(spark, rows, 2),
            create_documents_df(spark, rows[::-1], 5),
        )
        dfs_with_map_column = (
            df.withColumn("meta", F.create_map("source", "doc_id")) for df in input_dfs
        )
        first, second = (
            sorted(drop_exact_duplicates(df).select("doc_id", "text").collect())
            for df in dfs_with_map_column
        )
    assert first == second
    assert (
        first[:-1] == [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (5, "e")]
        and first[-1].doc_id == 6
    )
