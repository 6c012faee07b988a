"""Shared helpers for text operators: document normalisation, and array views over blocks of text within a task."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate amount of text a task processes at a time. A longer text forms its own block and is never truncated.
BLOCK_BYTES = 8 * 2**20
# Intermediate arrays take up to 30x the block size, so use smaller blocks where batching has little benefit.
SMALL_BLOCK_BYTES = 2**20

_SPACE = ord(" ")
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sanitize_text(column: Column | str = "text") -> Column:
    """Normalise text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def text_version_key() -> Column:
    """Return a text hash that distinguishes rows with the same (or a null) ``doc_id`` but different text."""
    return F.hash(sanitize_text()).alias("version")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols``, to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add a null-safe ``document`` join key."""
    # Match the key's type after materialization. Otherwise a join would cast it and trigger an extra shuffle.
    key = F.struct("doc_id", text_version_key()).cast(
        "struct<doc_id: long, version: int>"
    )
    return docs.select(key.alias("document"), F.struct("*").alias("row"))


def estimate_row_bytes() -> Column:
    """Estimate a document's memory footprint in a task, including a fixed per-row overhead."""
    return F.octet_length("text").cast("long") + 64


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of about ``partition_bytes`` are needed to hold the documents."""
    total_bytes = docs.agg(F.sum(estimate_row_bytes())).first()[0]
    return max(1, math.ceil((total_bytes or 0) / partition_bytes))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the total length."""
    _, offsets_buffer, data_buffer = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(
    rows: pa.Array | pa.RecordBatch, offsets: np.ndarray, target_size: int
) -> Iterator:
    """Split rows into non-empty slices of about ``target_size``, as measured by their content ``offsets``."""
    starts = np.flatnonzero(is_run_start(offsets[:-1] // target_size))
    return (
        rows.slice(start, end - start)
        for start, end in zip(starts, [*starts[1:], len(rows)])
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty blocks of about ``block_bytes`` of text."""
    release_memory()
    for batch in batches:
        if batch.num_rows:
            yield from slice_by_size(batch, byte_view(batch[column])[1], block_bytes)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses workers, so both allocators would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and the control characters from tab to carriage return."""
    return (data == _SPACE) | (data - np.uint8(9) < 5)


class Words(NamedTuple):
    """The whitespace-delimited words of a block of texts, with ASCII letters lowercased.

    Attributes:
        joined: All words concatenated, each followed by one space.
        offsets: Start offset of each word in ``joined``, followed by the total length.
        origins: Byte offset of each word in its source text.
        firsts: Index of each text's first word, followed by the total word count.
    """

    joined: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = byte_view(
            pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
        )
        in_word = ~is_whitespace(data)
        prev_in_word = np.roll(in_word, 1)
        boundaries = np.flatnonzero(in_word != prev_in_word)
        starts, ends = boundaries[::2], boundaries[1::2]

        joined = data[in_word | prev_in_word]
        offsets = np.concatenate([[0], np.cumsum(ends - starts + 1)])
        joined[offsets[1:] - 1] = _SPACE
        first_word_idx = np.searchsorted(starts, text_offsets)
        return cls(
            joined,
            offsets,
            starts - np.repeat(text_offsets[:-1], np.diff(first_word_idx)),
            first_word_idx,
        )

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, vectorised over 8-byte chunks. Very long words are hashed individually."""
        padded = np.append(self.joined, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        hashes = _splitmix64_mix(
            uint64_view[starts] & _BYTE_PREFIX_MASKS.take(sizes, mode="clip")
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in (8, 16, 24):
            chunks = uint64_view[starts[pending] + offset] & _BYTE_PREFIX_MASKS.take(
                sizes[pending] - offset, mode="clip"
            )
            hashes[pending] = _splitmix64_mix(hashes[pending] ^ chunks)
            pending = pending[sizes[pending] > offset + 8]
        hashes[pending] = hash_ranges(
            self.joined, starts[pending], self.offsets[pending + 1]
        )
        return hashes


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is a bijection with full avalanche."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_ranges(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    hash_fn: Callable = xxhash.xxh3_64_intdigest,
    seed: int = 0,
) -> np.ndarray:
    """Return the unsigned 64-bit hash of each byte range ``[start, end)`` of ``data``."""
    content = data.tobytes()
    hashes = (
        hash_fn(content[start:end], seed)
        for start, end in zip(memoryview(starts), memoryview(ends))
    )
    return np.fromiter(hashes, np.uint64, len(starts))
