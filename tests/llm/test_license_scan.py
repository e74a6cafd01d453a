import re

import pytest

from skyledger.llm import queries
from skyledger.llm.license_scan import scan_licenses
from skyledger.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
LICENSE_EDGE_CASE_ROWS = [
    (11, "CC-BY cc_by cc cc by by, ALL\nRIGHTS...reserved"),
    (11, "CC-BY cc_by cc cc by by, ALL\nRIGHTS...reserved"),
    (
        12,
        "cc\u00a0by écc by, general public licenses, all rİghts reserved, general the public license",
    ),
    (13, "cc by"),
    (14, "cc"),
    (15, f"{generate_text(60_000)} General Public License"),
    (16, "all rights reserved " * 3000),
    (None, "no id, but cc by"),
]


def compute_expected_scan_summary(doc_id: int | None, text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def assert_sample_license_matches(spark, data_dir: str) -> None:
    rows = queries.license_labels(spark, data_dir).collect()
    expected = [
        compute_expected_scan_summary(*row)
        for row in read_sample_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)


def test_sample_matches_brute_force_search(spark, sample_dir):
    assert_sample_license_matches(spark, sample_dir)


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + LICENSE_EDGE_CASE_ROWS, []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_sample_license_matches(spark, str(tmp_path))


def test_merges_nearby_alignment_diagonals_and_verifies_spans(spark):
    words = [f"w{i}" for i in range(40)]
    cases = {
        "edited": ["x"] * 5 + words[:10] + ["two", "more"] + words[10:20] + words[23:],
        "twice in a row": words + words,
        "a fragment": words[:15],
        "far apart": words[:20] + ["x"] * 50 + words[20:],
        "out of order": [
            word
            for start in range(0, 40, 8)
            for word in words[start + 4 : start + 8] + words[start : start + 4]
        ],
    }
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, " ".join(doc_words))
            for doc_id, doc_words in enumerate(cases.values())
        ],
    )
    results = scan_licenses(
        docs_df,
        [
            LicenseTemplate("terms", " ".join(words), 0.6),
            LicenseTemplate("no words", "..."),
        ],
    ).collect()
    assert {
        list(cases)[row.doc_id]: [
            (span.start, span.end, span.score) for span in row.spans
        ]
        for row in results
    } == {
        "edited": [(5, 44, 37 / 40)],
        "twice in a row": [(0, 40, 1), (40, 80, 1)],
        "a fragment": [],
        "far apart": [],
        "out of order": [],
    }


def test_detects_standard_notices_in_code_comments_with_one_word_changed(spark):
    tokenized_notices = (notice.text.split() for notice in LICENSE_NOTICES)
    texts = [
        "\n * ".join([*words[:12], "other", *words[13:]]) for words in tokenized_notices
    ]
    results = (
        scan_licenses(
            create_documents_df(spark, list(enumerate(texts))), LICENSE_NOTICES
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.label for span in row.spans] for row in results] == [
        [notice.label] for notice in LICENSE_NOTICES
    ]
