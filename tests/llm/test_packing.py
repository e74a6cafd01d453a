"""Test tokenization, power-of-two chunking and binary shards against the reference tokenizer library."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.length_buckets import (
    split_power_of_two_chunks,
    decompose_documents,
    assign_length_buckets,
    shuffle_within_buckets,
    write_buckets,
)
from skyledger.llm.token_shards import (
    Shard,
    best_fit_decreasing,
    read_segments,
    write_shards,
)
from skyledger.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_packed_tokens(chunks) -> Counter:
    """Count the occurrences of each (doc_id, position, token_id) in the chunks."""
    return Counter(
        (chunk.doc_id, position, token_id)
        for chunk in chunks
        for position, token_id in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )


def count_expected_tokens(rows, tokenize) -> Counter:
    return Counter(
        (doc_id, *indexed_token)
        for doc_id, text, *_ in rows
        for indexed_token in enumerate(tokenize(text))
    )


def test_fast_encoder_matches_reference_tokenizer_across_unicode(vocabulary, ids_of):
    code_points = [
        cp
        for cp in (*range(0x20000), *range(0x20000, 0x110000, 61))
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        "".join(f"a{chr(cp)}'s 1" for cp in code_points[start : start + 512])
        for start in range(0, len(code_points), 512)
    ]
    encoder = Encoder(vocabulary)
    for text in [
        *texts,
        "it's  \n\n they'LL\t",
        "a<|endoftext|> b",
        "x" * 20_000,
        " " * 1_100_000 + "x",
    ]:
        assert encoder.encode(text).tolist() == ids_of(text)


def test_encoder_supports_custom_tokenizer_and_end_id():
    custom_vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=70_000
    )
    expected = (
        Tokenizer.from_str(custom_vocabulary.definition)
        .encode("Hello  World", add_special_tokens=False)
        .ids
    )
    assert Encoder(custom_vocabulary).encode("Hello  World").tolist() == [
        *expected,
        70_000,
    ]
    assert Encoder(custom_vocabulary).largest_id == 70_000


def test_chunks_follow_binary_decomposition_of_length():
    assert list(split_power_of_two_chunks(2 * 8 + 4 + 1, 8)) == [
        (0, 8),
        (8, 8),
        (16, 4),
        (20, 1),
    ]


def test_edge_case_rows_are_decomposed_losslessly(spark, vocabulary, ids_of, tmp_path):
    sequences_df = assign_length_buckets(
        decompose_documents(create_documents_df(spark, EDGE_CASE_ROWS), vocabulary)
    )
    write_buckets(shuffle_within_buckets(sequences_df), str(tmp_path / "buckets"))
    chunks = (
        spark.read.parquet(str(tmp_path / "buckets")).orderBy("sequence_id").collect()
    )
    assert count_packed_tokens(chunks) == count_expected_tokens(EDGE_CASE_ROWS, ids_of)
    assert [chunk.sequence_id for chunk in chunks] == list(range(len(chunks)))
    assert [chunk.length for chunk in chunks] == sorted(
        1 << chunk.bucket for chunk in chunks
    )


def test_training_order_is_independent_of_partitioning(spark, vocabulary):
    rows = [(doc_id, generate_text(doc_id * 7, doc_id)) for doc_id in range(40)]
    single_partition_df, multi_partition_df = (
        assign_length_buckets(
            decompose_documents(
                create_documents_df(spark, rows, num_partitions), vocabulary, 64
            )
        )
        for num_partitions in (1, 5)
    )
    assert sorted(shuffle_within_buckets(single_partition_df).collect()) == sorted(
        shuffle_within_buckets(multi_partition_df).collect()
    )


def test_rejects_non_power_of_two_length(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(create_documents_df(spark, []), vocabulary, 1000)


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_best_fit_decreasing_matches_linear_search(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    placements = best_fit_decreasing(lengths, capacity)
    used_by_row = defaultdict(int)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        expected_offset = max(
            (
                used
                for used in used_by_row.values()
                if used + lengths[index] <= capacity
            ),
            default=0,
        )
        row, offset = placements[index]
        assert offset == used_by_row[row] == expected_offset
        used_by_row[row] += lengths[index]


def test_shards_preserve_tokens_boundaries_and_positions_of_edge_case_rows(
    spark, vocabulary, ids_of, tmp_path
):
    path = str(tmp_path / "odd name")
    write_shards(
        create_documents_df(spark, EDGE_CASE_ROWS),
        path,
        vocabulary,
        sequence_length=100,
        shard_tokens=50_000,
    )
    segments = read_segments(spark, path).collect()
    assert count_packed_tokens(segments) == count_expected_tokens(
        EDGE_CASE_ROWS, ids_of
    )
    assert all(
        segment.length == min(100, segment.doc_tokens - segment.start)
        for segment in segments
    )

    for shard_name in {segment.shard for segment in segments}:
        shard = Shard.load(path, shard_name)
        positions = shard.position_ids()
        padding_mask = np.ones(shard.ids.shape, bool)
        lengths_by_offset = dict(
            zip(shard.cu_seqlens.tolist(), np.diff(shard.cu_seqlens).tolist())
        )
        for segment in (segment for segment in segments if segment.shard == shard_name):
            segment_slice = (
                segment.row,
                slice(segment.offset, segment.offset + segment.length),
            )
            assert (
                lengths_by_offset[100 * segment.row + segment.offset] == segment.length
            )
            assert positions[segment_slice].tolist() == list(range(segment.length))
            padding_mask[segment_slice] = False
        assert (
            shard.cu_seqlens[-1] == shard.ids.size and not shard.ids[padding_mask].any()
        )
        assert np.load(f"{path}/{shard_name}.ids.npy", mmap_mode="r").dtype == np.uint16


def test_empty_input_produces_no_sequences(spark, vocabulary, tmp_path):
    assert (
        assign_length_buckets(
            decompose_documents(create_documents_df(spark, []), vocabulary)
        ).collect()
        == []
    )
    assert (
        write_shards(
            create_documents_df(spark, []), str(tmp_path), vocabulary
        ).collect()
        == []
    )


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.token_shards])
def test_packing_covers_all_sample_tokens_with_low_padding(
    spark, sample_dir, ids_of, query
):
    chunks = query(spark, sample_dir).orderBy("start").collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    expected = {
        doc_id: ids_of(text)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    for chunk in chunks:
        token_ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start : chunk.start + chunk.length], "<u4")
        )
        doc_lengths[chunk.doc_id] += chunk.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }

    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequence_key = (
            chunk.sequence_id
            if query is queries.packed_pieces
            else (chunk.shard, chunk.row)
        )
        assert chunk.offset == sequence_lengths[sequence_key]
        sequence_lengths[sequence_key] += chunk.length
    if query is queries.packed_pieces:
        assert all(
            length.bit_count() == 1 and length <= 1024
            for length in sequence_lengths.values()
        )
    else:
        assert max(
            sequence_lengths.values()
        ) == 1024 and sequence_lengths.total() > 0.97 * 1024 * len(sequence_lengths)
