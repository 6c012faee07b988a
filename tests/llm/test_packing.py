"""Test sequence packing against a naive first-fit decreasing implementation and the ``tokenizers`` library."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from garimpo.llm import queries
from garimpo.llm.packing import first_fit_decreasing, pack_documents
from garimpo.llm.tokenizing import (
    load_tokenizer,
    get_mergeable_ranks,
    read_tokenizer_definition,
    create_segment_cache,
    split_into_segments,
)
from tests.support import assert_same_rows, table


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer_definition(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encoders(definition):
    ranks = get_mergeable_ranks(definition)
    assert ranks
    return create_segment_cache(definition, ranks), load_tokenizer(definition)


def count_sequence_tokens(pieces) -> Counter:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    return token_counts


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        first_bin = next(
            index for index, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = first_bin, bin_loads[first_bin]
        bin_loads[first_bin] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, int), 20))))
        == expected
    )


@settings(deadline=None, max_examples=300)
@example(texts=["ends in blank lines\n\n", "starts with a word"])
@given(
    texts=st.lists(
        st.text(
            st.sampled_from(" \n\t\r's1.é\xa0\x1c\x85") | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_segment_encoding_matches_whole_text_encoding(encoders, texts):
    cache, tokenizer = encoders
    assert cache.joined_ids(*split_into_segments(pa.array(texts))).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_each_token_is_packed_exactly_once_regardless_of_partitioning(
    odd_docs, odd_rows, definition
):
    tokenizer = load_tokenizer(definition)
    expected = []
    for doc_id, text in odd_rows:
        ids = [*tokenizer.encode(text or "").ids, 7]
        expected += [
            (doc_id, start, len(ids), ids[start : start + 256])
            for start in range(0, len(ids), 256)
        ]

    input_dfs = odd_docs, odd_docs.coalesce(1)
    pieces, coalesced_pieces = (
        pack_documents(df, definition, 256, 7, group_bytes=70_000).collect()
        for df in input_dfs
    )
    actual = [
        (
            piece.doc_id,
            piece.start,
            piece.doc_tokens,
            np.frombuffer(piece.token_ids, "<u4").tolist(),
        )
        for piece in pieces
    ]
    assert_same_rows(actual, expected)
    assert_same_rows(pieces, coalesced_pieces)
    assert all(len(piece.token_ids) == 4 * piece.length for piece in pieces)
    assert max(count_sequence_tokens(pieces).values()) == 256


def test_heavily_duplicated_rows_do_not_skew_groups(spark, definition):
    rows = (
        [(1, "the same row")] * 2000
        + [(None, None)] * 2000
        + [(doc_id, f"text {doc_id}") for doc_id in range(2000)]
    )
    docs = table(spark, "doc_id long, text string", rows)
    tokenizer = load_tokenizer(definition)
    input_dfs = docs, docs.coalesce(1)
    pieces, coalesced_pieces = (
        pack_documents(df, definition, 64, 7, group_bytes=60_000).collect()
        for df in input_dfs
    )

    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(group_sizes) == 8 and max(group_sizes.values()) < 1.2 * len(rows) / 8
    expected = [
        (doc_id, len(tokenizer.encode(text or "").ids) + 1) for doc_id, text in rows
    ]
    assert_same_rows([(piece.doc_id, piece.length) for piece in pieces], expected)
    assert_same_rows(pieces, coalesced_pieces)
    assert max(count_sequence_tokens(pieces).values()) == 64


def test_sample_data_needs_under_one_percent_padding(spark, sample_dir):
    pieces = queries.pack_training_sequences(
        queries.read_table(spark, sample_dir, "documents")
    ).collect()
    token_counts = count_sequence_tokens(pieces)
    assert max(
        token_counts.values()
    ) == 2048 and token_counts.total() > 0.99 * 2048 * len(token_counts)
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)


def test_empty_input_returns_no_rows(odd_docs):
    assert queries.pack_training_sequences(odd_docs.limit(0)).collect() == []
