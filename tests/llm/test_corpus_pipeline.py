from collections import Counter

import corpus_pipeline
from skyledger.llm.recipe import read_corpus_table
from skyledger.storage.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_sample_rows


def test_stages_filter_expected_documents_and_preserve_schema(spark, sample_dir):
    labels = read_sample_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    sample = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    rows = [
        (doc_id + 100, text, source)
        for doc_id, text, source in sample
        if (doc_id, 1, 0) in labels
    ]
    longest_text = max((text for _, text, _ in rows), key=len)
    # Synthetic documents: a deliberately corrupted text, an exact duplicate and a near-duplicate.
    injected_docs = {
        9001: "!! ".join(longest_text.upper().split()),
        9002: longest_text.replace(" ", "  "),
        9003: f"{longest_text} the end",
    }
    docs = create_documents_df(spark, [*rows, *injected_docs.items(), *EDGE_CASE_ROWS])

    expected_dtypes = docs.dtypes
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    filtered, exact_deduped, near_deduped, mixed, _ = id_counts_by_stage

    assert [
        sorted(injected_docs.keys() & id_counts.keys())
        for id_counts in id_counts_by_stage[:3]
    ] == [[9002, 9003], [9003], []]
    assert sum(row[0] in filtered for row in rows) >= 0.99 * len(rows)
    assert near_deduped <= exact_deduped <= filtered and len(near_deduped) > 0.9 * len(
        rows
    )
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}
    assert Counter(row.doc_id for row in docs.filter("start = 0").collect()) == mixed
    assert (
        docs.filter("length(ids) = 4 * length").select("sequence_id").distinct().count()
        == docs.count()
    )


def test_empty_corpus_returns_no_sequences(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels"):
        read_corpus_table(spark, sample_dir, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
