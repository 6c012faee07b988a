"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Candidate pairs are pruned with a pivot table, which stores the distance from each fingerprint to a set of reference
fingerprints (pivots). By the triangle inequality, the largest difference between two fingerprints' pivot distances is
a lower bound on their own distance. The few remaining candidates are verified exactly.

A single table over all fingerprints would still be quadratic, so they are first partitioned into cells of bounded size.
The bits are split into ``max_distance + 1`` bands; by the pigeonhole principle, near-duplicates match on at least one
band and therefore share a cell. Oversized cells are split recursively on the bits that still vary within them. No step
introduces false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.graph.blocks import min_component_labels
from garimpo.graph.components import connected_components
from garimpo.llm.texts import (
    SMALL_BLOCK_BYTES,
    Words,
    hash_ranges,
    select_id_and_text,
    iter_text_blocks,
    text_version_key,
    wrap_with_document_key,
)
from garimpo.plans.joins import MIN_HOT_KEY_ROWS, find_hot_keys, salted_join, skew_join
from garimpo.plans.ordering import ascending_order, first_per_group
from garimpo.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42
NUM_PIVOTS = 32
CELL_ROWS = 4096

# Small cells share a pivot table of about this many rows.
_PIVOT_TABLE_ROWS = 1024
_ROWS_PER_BATCH = 512
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _fingerprint_blocks(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, block_bytes=SMALL_BLOCK_BYTES):
        words = Words.of(block["text"])
        doc_idx, word_idx = words.owners(), np.arange(words.firsts[-1])
        shingle_starts = word_idx[
            (word_idx + shingle_words <= words.firsts[doc_idx + 1])
            | (word_idx == words.firsts[doc_idx])
        ]
        doc_idx = doc_idx[shingle_starts]
        end_offsets = (
            words.offsets[
                np.minimum(shingle_starts + shingle_words, words.firsts[doc_idx + 1])
            ]
            - 1
        )
        hashes = hash_ranges(
            words.joined,
            words.offsets[shingle_starts],
            end_offsets,
            xxhash.xxh64_intdigest,
            SHINGLE_SEED,
        )

        # Building a histogram per hash byte takes 8 passes, whereas counting each bit would take 64.
        hash_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        histograms = (
            np.bincount(doc_idx * 256 + byte, minlength=len(block) * 256)
            for byte in hash_bytes
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
        )
        majority = 2 * bit_counts > np.bincount(doc_idx, minlength=len(block))[:, None]
        fingerprints = (
            np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
        )
        yield block.drop_columns(["text"]).append_column(
            "fingerprint", pa.array(fingerprints)
        )


def iter_candidate_pairs(
    fingerprints: np.ndarray, max_distance: int, num_pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j`` whose distances to every pivot differ by at most ``max_distance``.

    For each pivot and distance, a bitmap marks the rows whose pivot distance is within range. Intersecting a row's
    bitmaps prunes 64 pairs per operation.
    """
    pivots = np.random.default_rng(0).integers(
        2**64, size=(num_pivots, 1), dtype=np.uint64
    )
    pivot_table = np.bitwise_count(fingerprints ^ pivots).astype(np.int8)
    distances = np.arange(65, dtype=np.int8)[:, None]
    bitmaps = [
        np.packbits(np.abs(pivot_dists - distances) <= max_distance, axis=1)
        for pivot_dists in pivot_table
    ]
    for start in range(0, len(fingerprints), _ROWS_PER_BATCH):
        batch_bitmaps = (
            bitmap[pivot_dists[start : start + _ROWS_PER_BATCH]]
            for bitmap, pivot_dists in zip(bitmaps, pivot_table)
        )
        candidate_mask = np.unpackbits(
            reduce(np.bitwise_and, batch_bitmaps), axis=1, count=len(fingerprints)
        )
        rows, cols = np.divmod(
            np.flatnonzero(candidate_mask.view(bool)), len(fingerprints)
        )
        is_ordered = start + rows < cols
        yield start + rows[is_ordered], cols[is_ordered]


def _build_cell_edges(
    cells: DataFrame, num_rows: int, max_distance: int, num_pivots: int
) -> DataFrame:
    """Build a spanning forest of each cell's near-duplicates, with at most one edge per row even in dense cells."""

    def build_edges(group: pa.Table) -> pa.Table:
        signed = np.unique(group["fingerprint"].to_numpy())
        unsigned = signed.view(np.uint64)
        labels = np.arange(len(signed))
        for left, right in iter_candidate_pairs(unsigned, max_distance, num_pivots):
            is_match = (
                np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
            )
            labels = min_component_labels(
                len(unsigned), labels[left[is_match]], labels[right[is_match]]
            )[labels]
        return pa.table({"src": signed, "dst": signed[labels]}).filter(
            signed != signed[labels]
        )

    bucketed = cells.select(
        F.pmod("cell", max(1, math.ceil(num_rows / _PIVOT_TABLE_ROWS))).alias("table"),
        "fingerprint",
    )
    # This stage is CPU-bound on little data, so set the partition count to stop AQE from coalescing by size.
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        bucketed.repartition(num_partitions, "table")
        .groupBy("table")
        .applyInArrow(build_edges, "src long, dst long")
    )


def _partition_bits(varying_bits: Column, num_bands: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``num_bands`` bitmasks."""
    all_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % num_bands == band)
        return F.aggregate(
            band_bits, _long_literal(0), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_mask)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _split_cells(cells: DataFrame) -> DataFrame:
    """Assign each fingerprint to one subcell for each of its cell's ``masks``."""
    exploded = cells.withColumn("mask", F.explode("masks"))
    subcell_id = F.xxhash64(
        "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded.select(subcell_id.alias("cell"), "fingerprint")


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_pivots: int = NUM_PIVOTS,
    max_cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Build ``(src, dst)`` edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of near-duplicate pairs.

    Args:
        max_distance: Maximum Hamming distance between two near-duplicate fingerprints.
        num_pivots: Number of pivots in the pivot table. Like ``max_cell_rows``, it only affects performance.
        max_cell_rows: Cells with more fingerprints than this are split.
    """
    num_bands = max_distance + 1
    masks = np.array(
        [
            sum(1 << bit for bit in range(band, 64, num_bands))
            for band in range(num_bands)
        ],
        np.uint64,
    )
    initial_masks = F.array(*map(_long_literal, masks.view(np.int64).tolist()))
    pending = fingerprints.select(
        _long_literal(0).alias("cell"), "fingerprint", initial_masks.alias("masks")
    )
    num_pending, edge_dfs = fingerprints.count(), []
    while num_pending or not edge_dfs:
        cells = _split_cells(pending)
        num_rows = num_pending * num_bands
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        cell_stats = cells.groupBy("cell").agg(
            F.count("*").alias("rows"), varying_bits.alias("varying")
        )
        # Require a varying bit per band, so that each split leaves fewer varying bits and the loop terminates.
        oversized = cell_stats.filter(
            (F.col("rows") > max_cell_rows) & (F.bit_count("varying") >= num_bands)
        )
        if num_pending := oversized.agg(F.sum("rows")).first()[0] or 0:
            split_masks = oversized.select(
                "cell", _partition_bits(F.col("varying"), num_bands).alias("masks")
            )
            with_masks = materialize(skew_join(cells, split_masks, "cell", "left"))
            cells = with_masks.filter(F.isnull("masks"))
            pending = with_masks.filter(F.isnotnull("masks"))
        edge_dfs.append(
            _build_cell_edges(cells, num_rows - num_pending, max_distance, num_pivots)
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of each ``document``."""
    fingerprint_fn = partial(_fingerprint_blocks, shingle_words=shingle_words)
    fingerprints = select_id_and_text(docs, text_version_key()).mapInArrow(
        fingerprint_fn, "doc_id long, version int, fingerprint long"
    )
    return fingerprints.select(
        F.struct("doc_id", "version").alias("document"), "fingerprint"
    )


def _find_representatives(
    fingerprints: DataFrame, max_distance: int
) -> tuple[DataFrame, list[int]]:
    """Return each distinct ``fingerprint`` with its group's first document as ``leader``, and the hot fingerprints."""
    null_ids_last = F.struct(F.isnull("document.doc_id").alias("nameless"), "document")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(null_ids_last).alias("first"), F.count("*").alias("copies")
    )
    distinct, metrics = materialize_with_metrics(
        distinct, frequent=F.count_if(F.col("copies") >= MIN_HOT_KEY_ROWS)
    )
    edges, edge_count = materialize_with_count(
        build_fingerprint_edges(distinct, max_distance)
    )
    components = connected_components(edges, edge_count=edge_count).toDF(
        "fingerprint", "component"
    )

    first_docs = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("earliest"))
    )
    with_components = distinct.join(
        skew_join(components, first_docs, "component"), "fingerprint", "left"
    )
    representatives = with_components.select(
        "fingerprint", F.coalesce("earliest", "first")["document"].alias("leader")
    )
    return representatives, (
        find_hot_keys(distinct, "fingerprint", F.col("copies"))
        if metrics["frequent"]
        else []
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the smallest id in its group.

    A shingle is ``shingle_words`` consecutive words of the full text, or all words if there are fewer. A fingerprint
    bit is set if it is set in the XXH64 hash of more than half of the shingles, so ties give 0. Documents are grouped
    transitively when their fingerprints are within Hamming distance ``max_distance``.

    Null, empty and whitespace-only texts have fingerprint zero and are grouped like any other. Duplicate rows each get
    an output row. ``component_id`` is null only if all ids in the group are null. Other columns are ignored, and empty
    input gives empty output.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words))
    representatives, hot_keys = _find_representatives(fingerprints, max_distance)
    grouped = salted_join(
        fingerprints, representatives, ["fingerprint"], hot_keys, "document"
    )
    return grouped.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: its representative, with all its columns.

    Null, empty and whitespace-only texts collapse to a single row, as do duplicate rows. Long texts are not truncated.
    Other columns may have any name, and empty input gives empty output.
    """
    representatives, _ = _find_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    # Rows with the same id and text may differ in other columns, so hash those to break ties deterministically.
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    deduplicated = first_per_group(
        wrap_with_document_key(docs).withColumn("rest", tiebreaker),
        ["document"],
        ascending_order("rest"),
    )
    representative_keys = representatives.select(
        F.col("leader").alias("document")
    ).distinct()
    return deduplicated.join(representative_keys, "document").select("row.*")
