"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into pseudo-random groups of bounded size, which mixes sources and needs one shuffle.
Each group is tokenised and packed independently. A segment tree over the remaining capacity of its sequences finds the
first one that fits a chunk in logarithmic time.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.llm.texts import (
    select_id_and_text,
    release_memory,
    estimate_row_bytes,
    iter_text_blocks,
)
from garimpo.llm.tokenizing import (
    load_tokenizer,
    get_mergeable_ranks,
    validate_word_boundaries,
    create_segment_cache,
    split_into_segments,
)
from garimpo.plans.scratch import materialize

GROUP_BYTES = 16 * 2**20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long"
_SEQUENCE_BITS = 32
# A group is tokenised in blocks of this size. A block's arrays use about 12 times as much memory.
_BLOCK_BYTES = 2 * 2**20
# An id is a hot key if it has multiple rows whose total size exceeds this fraction of a group.
_HOT_ID_FRACTION = 0.125


class CapacitySegmentTree:
    """A max segment tree over bins: leaves hold remaining capacity, and internal nodes the maximum of their children."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough capacity. Returns the bin index and the item's offset in it."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset in that bin. Items of equal size are placed in input order."""
    tree = CapacitySegmentTree(len(sizes), capacity)
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    for item in np.argsort(-sizes, kind="stable"):
        bins[item], offsets[item] = tree.place(int(sizes[item]))
    return bins, offsets


def _chunk_documents(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    """Append ``eos_id`` to each document, and split it into chunks of ``capacity`` tokens plus a remainder."""
    doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
    flat_ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id).astype(
        "<u4"
    )
    doc_tokens = np.diff(doc_offsets) + 1
    chunk_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    ) * capacity
    lengths = np.minimum(capacity, doc_tokens[doc_indices] - starts)

    byte_offsets = np.concatenate([[0], np.cumsum(lengths * flat_ids.itemsize)])
    token_ids = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_indices),
        [None, *map(pa.py_buffer, (byte_offsets, flat_ids))],
    )
    columns = {
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_indices],
    }
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            **columns,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )


def _number_duplicates(
    texts_df: DataFrame, batch_bytes: int, num_partitions: int
) -> DataFrame:
    """Number duplicate rows in a ``copy`` column. They are shuffled as a count, then exploded in bounded batches."""
    counts_df = texts_df.groupBy("doc_id", "text").count()
    rows_per_batch = F.ceil(batch_bytes / estimate_row_bytes())
    batches_df = counts_df.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", rows_per_batch))
    )
    copy_number = F.explode(
        F.sequence("first", F.least(F.col("first") + rows_per_batch - 1, "count"))
    ).alias("copy")
    # The output is far larger than the input, so fix the partition count to stop AQE from coalescing by input size.
    return batches_df.repartition(num_partitions, "doc_id", "text", "first").select(
        "doc_id", "text", copy_number
    )


def _shuffle_into_groups(texts_df: DataFrame, group_bytes: int, seed: int) -> DataFrame:
    """Assign each text a pseudo-random ``group`` and repartition by it.

    Duplicate rows would all hash to the same group, so rows with hot ids are salted with their copy number.
    """
    num_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_stats_df = texts_df.groupBy(F.col("doc_id").alias("id")).agg(
        F.count("*").alias("rows"), F.sum(estimate_row_bytes()).alias("bytes")
    )
    is_hot = (F.col("rows") > 1) & (F.col("bytes") > _HOT_ID_FRACTION * group_bytes)
    total_bytes, has_hot_ids = id_stats_df.agg(
        F.sum("bytes"), F.bool_or(is_hot)
    ).first()
    if has_hot_ids:
        hot_ids_df = materialize(id_stats_df.filter(is_hot).select("id"))
        same_id = F.col("doc_id").eqNullSafe(F.col("id"))
        salted_df = _number_duplicates(
            texts_df.join(hot_ids_df, same_id, "left_semi"), group_bytes, num_partitions
        )
        texts_df = texts_df.join(hot_ids_df, same_id, "left_anti").unionByName(
            salted_df, allowMissingColumns=True
        )

    num_groups = max(1, math.ceil((total_bytes or 0) / group_bytes))
    group = (
        F.pmod(F.xxhash64(F.lit(seed), *texts_df.columns), num_groups)
        .cast("int")
        .alias("group")
    )
    return texts_df.select("doc_id", "text", group).repartitionById(
        min(num_groups, num_partitions), "group"
    )


def pack_documents(
    docs_df: DataFrame,
    tokenizer: str,
    capacity: int,
    eos_id: int,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per document chunk with its assigned sequence.

    The columns are ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``, ``doc_tokens``,
    ``token_ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``. The chunks of a sequence
    are contiguous from offset 0. Only documents longer than a sequence are split.

    A null or empty text yields only ``eos_id``. Chunks of equal length are placed in order of id and text, so the result
    does not depend on partitioning. Duplicate rows and null ids are packed like any others, and heavily duplicated rows
    are spread over all groups. Other columns are ignored, and empty input returns no rows.

    Args:
        tokenizer: The JSON definition of a tokenizer; see ``read_tokenizer_definition``.
        capacity: The maximum number of tokens in a sequence.
        eos_id: The token id appended to every document.
        group_bytes: The approximate amount of text packed together, which a task holds in memory at once.
        seed: The hash seed for assigning documents to groups.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    validate_word_boundaries(load_tokenizer(tokenizer))
    ranks = get_mergeable_ranks(tokenizer)

    def tokenize_and_chunk(group: pa.Table) -> list[pa.RecordBatch]:
        segment_cache = create_segment_cache(tokenizer, ranks)
        sorted_docs = group.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        blocks = iter_text_blocks(sorted_docs.to_batches(), block_bytes=_BLOCK_BYTES)
        return [
            _chunk_documents(
                block["doc_id"],
                segment_cache.joined_ids(*split_into_segments(block["text"])),
                capacity,
                eos_id,
            )
            for block in blocks
        ]

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        chunks = pa.Table.from_batches(tokenize_and_chunk(group))
        release_memory()
        bins, offsets = first_fit_decreasing(chunks["length"].to_numpy(), capacity)
        sequence_ids = (key[0].as_py() << _SEQUENCE_BITS) + bins
        return chunks.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    return (
        _shuffle_into_groups(select_id_and_text(docs_df), group_bytes, seed)
        .groupBy("group")
        .applyInArrow(pack_group, _PIECE_SCHEMA)
    )
