"""Rank-based byte-level BPE that produces the same token ids as ``tiktoken`` for ordinary text.

Texts are pre-tokenized into pieces, and ``merge_matrix`` merges a block's distinct pieces in one batch, with no shuffle.
Token ids are packed as little-endian unsigned 32-bit integers, the format that training jobs read.
"""

import base64
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from garimpo.llm.merge_matrix import PairRankTable, merge_pieces
from garimpo.llm.texts import (
    SMALL_BLOCK_BYTES,
    byte_view,
    slice_by_size,
    iter_text_blocks,
    sanitize_text,
)
from garimpo.llm.tokenizing import (
    BYTE_LEVEL_SPLIT_PATTERN,
    TokenIdCache,
    split_into_segments,
)

_TOKEN_ID_DTYPE = np.dtype("<u4")


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse the contents of a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, filter(None, content.splitlines()))
    }


def _pretokenize(texts: Sequence[str]) -> tuple[pa.Array, list[int]]:
    """Split texts by the pattern. Return the pieces and each text's start offset, followed by the piece count."""
    # ``regex`` is faster, but matches letters from newer Unicode versions that the tokenizer libraries do not.
    split_ascii = regex.compile(BYTE_LEVEL_SPLIT_PATTERN).findall
    split_unicode = pre_tokenizers.Split(
        Regex(BYTE_LEVEL_SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    pieces, offsets = [], [0]
    for text in texts:
        pieces += (
            split_ascii(text)
            if text.isascii()
            else [piece for piece, _ in split_unicode(text)]
        )
        offsets.append(len(pieces))
    return pa.array(pieces, pa.large_string()), offsets


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy()
    buffers = (offsets - offsets[0]) * _TOKEN_ID_DTYPE.itemsize, ids.values.to_numpy()[
        offsets[0] : offsets[-1]
    ].astype(_TOKEN_ID_DTYPE)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


class RankCodec:
    """Encodes and decodes columns. Rows are processed independently, so duplicates and other columns have no effect.

    Args:
        ranks: Maps each token's bytes to a unique rank, which is also its id. Must include all 256 single bytes.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "Ranks must be distinct, and every single byte must have one."
            )
        self._pairs = PairRankTable(ranks)
        # The extra entry at the end is an empty sentinel that out-of-range ids decode to.
        self._spellings = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )

    def _ids_of_pieces(self, pieces: Sequence[str]) -> pa.ListArray:
        """Encode pieces with BPE. A piece that is in the vocabulary gets that id, even if no merge order produces it."""
        piece_bytes = pa.array(pieces, pa.string()).cast(pa.binary())
        exact_match_ids = pc.index_in(piece_bytes, self._spellings)
        singleton_lists = pa.ListArray.from_arrays(
            np.arange(len(piece_bytes) + 1, dtype=np.int32), exact_match_ids
        )
        return pc.if_else(
            exact_match_ids.is_valid(),
            singleton_lists,
            merge_pieces(piece_bytes, self._pairs),
        )

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_cache = TokenIdCache(self._ids_of_pieces)
        segment_cache = TokenIdCache(
            lambda segments: piece_cache.joined_ids(*_pretokenize(segments))
        )
        for block in iter_text_blocks(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            ids = segment_cache.joined_ids(*split_into_segments(block["text"]))
            yield from map(
                _pack_ids, slice_by_size(ids, ids.offsets.to_numpy(), SMALL_BLOCK_BYTES)
            )

    def _decoded(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = byte_view(packed_ids.fill_null(b""))
        token_bytes = self._spellings.take(
            np.minimum(data.view(_TOKEN_ID_DTYPE), len(self._spellings) - 1)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets // _TOKEN_ID_DTYPE.itemsize,
                token_bytes,
                mask=packed_ids.is_null(),
            ),
            b"",
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to packed token ids, without truncating. Null or empty text gives no ids.

        Special token strings are encoded as ordinary text, and invalid UTF-8 is replaced with U+FFFD.
        """

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return F.arrow_udf(encode_batches, "binary")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids to bytes. Null input gives null; unknown ids and a truncated trailing id are skipped."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for packed_ids in batches:
                yield from map(
                    self._decoded,
                    slice_by_size(
                        packed_ids,
                        byte_view(packed_ids.fill_null(b""))[1],
                        SMALL_BLOCK_BYTES,
                    ),
                )

        num_bytes = F.octet_length(ids)
        return F.arrow_udf(decode_batches, "binary")(
            F.substring(ids, F.lit(1), num_bytes - num_bytes % _TOKEN_ID_DTYPE.itemsize)
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF, returning a struct of packed ``ids`` and ``decoded`` bytes."""

        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for packed_ids in self._encoded(batches):
                yield pa.StructArray.from_arrays(
                    [packed_ids, self._decoded(packed_ids)], ["ids", "decoded"]
                )

        return F.arrow_udf(round_trip_batches, "struct<ids: binary, decoded: binary>")(
            sanitize_text(text)
        )


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary column."""
    return (F.octet_length(ids) / _TOKEN_ID_DTYPE.itemsize).cast("long")
