"""Tests for byte-level BPE encoding and decoding, with ``tiktoken`` as the reference."""

import random
import struct
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from garimpo.llm import merge_matrix, queries
from garimpo.llm.byte_bpe import RankCodec, parse_ranks
from garimpo.llm.merge_matrix import NO_RANK, PAD, PairRankTable, merge_pieces
from garimpo.llm.tokenizing import BYTE_LEVEL_SPLIT_PATTERN, read_tokenizer_definition
from tests.support import assert_same_rows, collect_rows, table

_SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def _make_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def _reference_bpe_merge(piece: bytes, ranks) -> list[int]:
    parts = [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def ranks(request):
    return parse_ranks(read_tokenizer_definition(request.param))


@pytest.fixture(scope="module")
def codec(ranks):
    return RankCodec(ranks)


def _assert_matches_tiktoken(docs, codec, ranks):
    reference_encode = _make_tiktoken_encoder(ranks)
    round_trips = docs.select("text", codec.round_trip("text").alias("trip"))
    for text, ids, decoded in collect_rows(
        round_trips, "text", "trip.ids", "trip.decoded"
    ):
        assert (ids, decoded) == (reference_encode(text), (text or "").encode())


@pytest.mark.parametrize("widest", [0, 512])
@pytest.mark.parametrize("seed", range(15))
def test_merges_leftmost_first_with_arbitrary_rank_order(seed, widest):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"aabc", k=rng.randint(2, 5))) for _ in range(60)}
    )
    ranks = _SINGLE_BYTE_RANKS | dict(
        zip(tokens, rng.sample(range(256, 999), len(tokens)))
    )
    pieces = [
        bytes(rng.choices(b"aaabc", k=size)) for size in [*range(40), 200] * 2
    ] + [b"a" * 101, b"ab" * 50]

    merged = merge_pieces(pa.array(pieces), PairRankTable(ranks), widest)
    assert merged.to_pylist() == [
        _reference_bpe_merge(piece, ranks) for piece in pieces
    ]


def _record_matrix_shapes(
    monkeypatch, pieces: list[bytes], ranks
) -> list[tuple[int, int]]:
    shapes = []
    original_merge_rows = merge_matrix._merge_rows

    def merge_rows_spy(tokens, *args):
        shapes.append(tokens.shape)
        return original_merge_rows(tokens, *args)

    monkeypatch.setattr(merge_matrix, "_merge_rows", merge_rows_spy)
    merged = merge_pieces(pa.array(pieces, pa.binary()), PairRankTable(ranks))
    assert merged.to_pylist() == [
        _reference_bpe_merge(piece, ranks) for piece in pieces
    ]
    return shapes


def test_batches_long_pieces_of_similar_length_into_one_matrix(monkeypatch):
    rng = random.Random(3)
    tokens = [b"aab", b"ab", b"bba", b"aa", b"abab", b"ba", b"bb"]
    ranks = _SINGLE_BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    pieces = [bytes(rng.choices(b"ab", k=size)) for size in range(620, 650)]
    assert _record_matrix_shapes(monkeypatch, pieces, ranks) == [(30, 651)]


def test_splits_unspaced_cjk_text_into_narrow_rows(monkeypatch, ranks):
    piece = "".join(
        map(chr, random.Random(4).choices(range(0x4E00, 0x6000), k=500))
    ).encode()
    assert (
        max(
            width
            for _, width in _record_matrix_shapes(monkeypatch, [b"", piece, b""], ranks)
        )
        < len(piece) / 20
    )


def test_empty_input_builds_no_matrix(monkeypatch):
    assert _record_matrix_shapes(monkeypatch, [], _SINGLE_BYTE_RANKS) == []


def test_pair_rank_table_contains_exactly_the_mergeable_pairs(ranks):
    token_by_rank = {rank: token for token, rank in ranks.items()}
    rng = np.random.default_rng(0)
    left, right = rng.integers(0, 1500, (2, 50_000), np.int32)
    expected = [
        ranks.get(token_by_rank[left_id] + token_by_rank[right_id], NO_RANK)
        for left_id, right_id in zip(left, right)
    ]
    pair_ranks = PairRankTable(ranks)
    assert pair_ranks.of(left, right).tolist() == expected and len(set(expected)) > 100
    assert (
        pair_ranks.of(
            np.array([PAD, 5, PAD], np.int32), np.array([5, PAD, PAD], np.int32)
        ).tolist()
        == [NO_RANK] * 3
    )


def test_round_trips_edge_case_documents(odd_docs, odd_rows, codec, ranks):
    _assert_matches_tiktoken(odd_docs, codec, ranks)
    decoded_df = odd_docs.select(
        "doc_id", codec.decode(codec.encode("text")).cast("string")
    )
    assert_same_rows(
        decoded_df.collect(), [(doc_id, text or "") for doc_id, text in odd_rows]
    )
    assert not odd_docs.limit(0).select(codec.round_trip("text")).collect()


def test_matches_tiktoken_on_unicode_code_points_and_random_strings(
    spark, codec, ranks
):
    rng = random.Random(1)
    code_point_samples = [
        f"e{chr(code_point)}'s "
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0 　'sStdlmé中1٣-😀́՘",
        "'ll",
        "'re",
        "  ",
        " the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(code_point_samples[start : start + 2000])
        for start in range(0, len(code_point_samples), 2000)
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)
    ]
    _assert_matches_tiktoken(
        table(spark, "text string", [(text,) for text in texts]), codec, ranks
    )


def test_matches_tiktoken_on_very_long_pieces(spark, codec, ranks):
    letters = "".join(random.Random(2).choices("etaoinshr", k=60_000))
    texts = ["a" * 100_001, " " * 30_000 + "x", "=-" * 20_000, letters, "中文" * 5000]
    _assert_matches_tiktoken(
        table(spark, "text string", [(text,) for text in texts]), codec, ranks
    )


def test_decode_handles_null_unknown_and_truncated_ids(spark):
    valid_ids = struct.pack("<2I", *b"hi")
    rows = [
        (0, None),
        (1, b""),
        (2, struct.pack("<2I", 256, 2**32 - 1) + valid_ids),
        (3, valid_ids + b"x"),
    ]
    decoded_df = table(spark, "number int, ids binary", rows).select(
        "number", RankCodec(_SINGLE_BYTE_RANKS).decode("ids")
    )
    assert dict(decoded_df.collect()) == {0: None, 1: b"", 2: b"hi", 3: b"hi"}


def test_rejects_incomplete_or_duplicate_ranks():
    for ranks in ({b"a": 0}, _SINGLE_BYTE_RANKS | {b"ab": 7}):
        with pytest.raises(ValueError, match="distinct"):
            RankCodec(ranks)


def test_round_trip_query_matches_tiktoken_on_sample_data(spark, sample_dir):
    reference_encode = _make_tiktoken_encoder(
        parse_ranks(read_tokenizer_definition(queries.BYTE_RANKS))
    )
    docs = collect_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(ids := reference_encode(text)) // 4,
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in docs
    ]
    assert_same_rows(queries.byte_token_round_trips(spark, sample_dir), expected)
