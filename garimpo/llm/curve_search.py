"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Each curve projects the normalised vectors onto a few random axes, shifts them and sorts them by Hilbert key (Liao,
Lopez and Leutenegger, ICDE 2001). Spark range-partitions the keys, which gives every row its position on every curve.
A query is compared with the rows in a window around its own position, and the windows of all curves are merged and
reranked by exact inner product.

The required window size depends on the data, from a few rows for tight clusters to a large fraction of the table for
uniformly distributed vectors. It is calibrated by running a brute-force search for a bounded sample of the queries and
choosing the smallest window that reaches the target recall.

A vector with a large norm can outscore a smaller one that is closer in angle. Each curve is therefore ordered by norm
band first, and a query has one window per band. A band is pruned when its norms are too small to beat the query's
matches from the highest-norm bands.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.functions.constants import collection_literal
from garimpo.llm.vectors import (
    MATCH_SCHEMA,
    SearchSpace,
    to_list_array,
    to_matrix,
    select_finite_vectors,
    search_tiles,
    squared_norm,
)
from garimpo.plans.scratch import materialize

NUM_CURVES = 8
TARGET_RECALL = 0.96
# Maximum sample sizes: candidates for fitting the curves, and queries for calibrating the window.
CURVE_SAMPLE_SIZE = 2048
NUM_PROBE_QUERIES = 256
SEGMENT_ROWS = 16_384
QUERIES_PER_TILE = 4096

_AXES, _BITS = 12, 5
# The grid spans this many standard deviations per axis, and is shifted by up to half a standard deviation either way.
_GRID_STDDEVS = 8
_QUERY_BATCH_SIZE = 64
# The squared norm halves from each band to the next. The last band also holds all vectors with smaller norms.
_NUM_BANDS = 24


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axes[0] ^= swap_mask ^ low_mask * is_bit_set
            axis ^= swap_mask
    # The interleaved bits are a Gray code, so each bit of the key is their prefix XOR.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Curves:
    """Per-curve projections and shifts that map normalised vectors into the unit cube."""

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, curve_count: int, seed: int) -> "Curves":
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        axes = np.linalg.qr(rng.standard_normal((curve_count, dim, min(_AXES, dim)))).Q
        projected = (
            _l2_normalize(sample) if len(sample) else np.zeros((1, dim))
        ) @ axes
        grid_widths = _GRID_STDDEVS * np.maximum(
            projected.std(axis=1, keepdims=True), 1e-9
        )
        centres = 0.5 + rng.uniform(-0.5, 0.5, grid_widths.shape) / _GRID_STDDEVS
        return cls(
            axes / grid_widths,
            centres - projected.mean(axis=1, keepdims=True) / grid_widths,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the Hilbert key of each vector on each curve."""
        cells = np.clip(
            (_l2_normalize(vectors) @ self.projections + self.shifts) * 2**_BITS,
            0,
            2**_BITS - 1,
        )
        return np.column_stack(
            [hilbert_keys(curve_cells, _BITS) for curve_cells in cells]
        )


def _rerank(
    search_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    vectors: np.ndarray,
    top_k: int,
    mask=True,
) -> pa.RecordBatch:
    """Return each query's ``top_k`` vectors by inner product, among the pairs selected by ``mask``.

    A matrix product builds a shortlist. Its rounding error depends on row position, so shortlisted pairs are rescored
    by summing from left to right. This ensures that identical vectors tie and a pair has the same score in every task.
    """
    approx_scores = np.where(mask, queries @ vectors.T, -np.inf)
    threshold = (
        np.partition(approx_scores, -top_k, axis=1)[:, -top_k]
        if len(candidate_ids) > top_k
        else -np.inf
    )
    tolerance = (
        np.abs(queries).sum(axis=1)
        * np.abs(vectors).max(initial=0)
        * 4
        * queries.shape[1]
        * np.finfo(float).eps
    )
    rows, columns = np.nonzero(
        (approx_scores >= (threshold - tolerance)[:, None]) & mask
    )
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(queries.T, vectors.T):
        scores += query_values[rows] * candidate_values[columns]
    order = np.lexsort((candidate_ids[columns], -scores, rows))
    top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < top_k]
    return pa.record_batch(
        {
            "search_id": search_ids[rows[top_indices]],
            "vec_id": candidate_ids[columns[top_indices]],
            "score": scores[top_indices],
        }
    )


def _count_within_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``before`` column with the number of preceding indexed rows in the same sorted range partition."""
    running_count = 0
    for batch in batches:
        indexed = batch["indexed"].to_numpy()
        yield batch.append_column(
            "before",
            pa.array(running_count + np.cumsum(indexed, dtype=np.int64) - indexed),
        )
        running_count += indexed.sum()


def _band_index(max_norm: float) -> Column:
    log_ratio = F.nanvl(2 * math.log2(max_norm) - F.log2(squared_norm()), F.lit(0.0))
    return F.greatest(
        F.least(F.floor(log_ratio), F.lit(_NUM_BANDS - 1)), F.lit(0)
    ).cast("int")


def compute_curve_positions(
    space: SearchSpace, curves: Curves
) -> tuple[DataFrame, DataFrame]:
    """Return the ``position`` of each ``vec_id`` on each ``curve``, for the queries and for the candidates.

    A position is the number of preceding candidates, in earlier range partitions and in the row's own. A candidate
    belongs to one ``band``, while a query is replicated to every non-empty band. Vectors are dropped before the sort.
    """
    dim = space.width

    def compute_keys(vectors: pa.Array) -> pa.Array:
        return to_list_array(curves.keys(to_matrix(vectors, dim)))

    candidate_band = _band_index(space.longest)
    all_bands = collection_literal(
        [
            band
            for (band,) in space.candidates.select(candidate_band).distinct().collect()
        ],
        "array<int>",
    )
    df = space.candidates.select(
        "vec_id",
        "vector",
        F.lit(1).alias("indexed"),
        F.array(candidate_band).alias("band"),
    )
    df = df.union(space.searches.select("vec_id", "vector", F.lit(0), all_bands))
    curve_keys = F.posexplode(F.arrow_udf(compute_keys, "array<long>")("vector")).alias(
        "curve", "key"
    )
    df = df.select("vec_id", "indexed", "band", curve_keys).withColumn(
        "band", F.explode("band")
    )
    sorted_df = df.orderBy("curve", "band", "key", "vec_id", "indexed")
    sorted_df = sorted_df.withColumn("range", F.spark_partition_id()).drop("key")
    ranked_df = materialize(
        sorted_df.mapInArrow(
            _count_within_range, f"{sorted_df.schema.toDDL()}, before long"
        )
    )

    partition_sizes = dict(ranked_df.groupBy("range").agg(F.sum("indexed")).collect())
    partition_offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    curve_offset = F.col("curve").cast("long") * space.candidate_count
    position = (
        collection_literal(partition_offsets, "array<bigint>")[F.col("range")]
        + F.col("before")
        - curve_offset
    )
    output_cols = ["vec_id", "curve", "band", position.alias("position")]
    return ranked_df.filter("indexed = 0").select(*output_cols), ranked_df.filter(
        "indexed = 1"
    ).select(*output_cols)


class SearchRadius(NamedTuple):
    """The window radius in ``positions``, and the last band that is searched for every query without pruning."""

    positions: int
    usual_band: int


def fit_search_radius(
    space: SearchSpace,
    query_positions: DataFrame,
    candidates: DataFrame,
    target_recall: float,
) -> SearchRadius:
    """Estimate the window radius that reaches ``target_recall``, and the median band of the true neighbours."""
    probe_ids, probe_vectors = space.sample(space.searches, NUM_PROBE_QUERIES)
    dim, top_k = space.width, space.depth

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _rerank(
                probe_ids,
                probe_vectors,
                batch["vec_id"].to_numpy(),
                to_matrix(batch["vector"], dim),
                top_k,
            )

    ground_truth = space.best(
        space.candidates.mapInArrow(
            brute_force_search, MATCH_SCHEMA.format(score_type="double")
        )
    )
    # Small enough to broadcast: at most NUM_PROBE_QUERIES * top_k ground-truth pairs, each with one row per curve.
    neighbour_positions = candidates.join(
        F.broadcast(ground_truth.filter("search_id != vec_id")), "vec_id"
    )
    window_centres = query_positions.selectExpr(
        "vec_id AS search_id", "curve", "band", "position AS centre"
    )
    pairs = window_centres.join(
        F.broadcast(neighbour_positions), ["search_id", "curve", "band"]
    )
    min_gap = F.min(F.abs(F.col("position") - F.col("centre"))).alias("gap")
    gap_rows = pairs.groupBy("search_id", "vec_id", "band").agg(min_gap).collect()
    gaps, bands = (
        sorted(row[name] for row in gap_rows) or [0] for name in ("gap", "band")
    )
    return SearchRadius(
        max(top_k, gaps[math.ceil(target_recall * len(gaps)) - 1]),
        bands[len(bands) // 2],
    )


def search_windows(
    space: SearchSpace, windows: DataFrame, candidates: DataFrame, segment_rows: int
) -> DataFrame:
    """Return each query's top matches in each of its windows, which span curve positions ``first`` to ``last``."""
    dim, top_k = space.width, space.depth

    def search_segment(queries: pa.Table, segment: pa.Table) -> pa.Table:
        queries = queries.sort_by("first")
        segment = segment.sort_by("position")
        positions = segment["position"].to_numpy()
        ids = segment["vec_id"].to_numpy()
        vectors = to_matrix(segment["vector"], dim)
        matches = []
        for batch in queries.to_batches(_QUERY_BATCH_SIZE):
            first, last = (
                batch[name].to_numpy()[:, None] for name in ("first", "last")
            )
            candidate_slice = slice(
                *np.searchsorted(positions, [first.min(), last.max() + 1])
            )
            in_window = (positions[candidate_slice] >= first) & (
                positions[candidate_slice] <= last
            )
            query_arrays = batch["vec_id"].to_numpy(), to_matrix(batch["vector"], dim)
            matches.append(
                _rerank(
                    *query_arrays,
                    ids[candidate_slice],
                    vectors[candidate_slice],
                    top_k,
                    in_window,
                )
            )
        return pa.Table.from_batches(matches)

    def segment_index(position_col: str) -> Column:
        return F.floor(F.col(position_col) / segment_rows)

    query_segments = windows.withColumn(
        "segment", F.explode(F.sequence(segment_index("first"), segment_index("last")))
    )
    candidate_segments = candidates.join(space.candidates, "vec_id").withColumn(
        "segment", segment_index("position")
    )
    return search_tiles(
        query_segments,
        candidate_segments,
        ["curve", "band", "segment"],
        search_segment,
        "double",
        QUERIES_PER_TILE,
    )


def plan_search(
    space: SearchSpace,
    curves: Curves,
    target_recall: float,
    segment_rows: int = SEGMENT_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Return the search windows left after band pruning, and the matches found in them."""
    query_positions, candidates = compute_curve_positions(space, curves)
    radius = fit_search_radius(space, query_positions, candidates, target_recall)
    band = F.col("band")
    position = F.col("position")
    band_sizes = dict(candidates.filter("curve = 0").groupBy("band").count().collect())
    band_offsets = collection_literal(
        list(accumulate((band_sizes.get(i, 0) for i in range(_NUM_BANDS)), initial=0)),
        "array<bigint>",
    )
    first = F.greatest(position - radius.positions, band_offsets[band]).alias("first")
    last = F.least(position + radius.positions, band_offsets[band + 1] - 1).alias(
        "last"
    )
    windows = query_positions.select("vec_id", "curve", "band", first, last).join(
        space.searches, "vec_id"
    )

    initial_windows = windows.filter(band <= radius.usual_band)
    matches = search_windows(space, initial_windows, candidates, segment_rows)
    if max(band_sizes, default=0) <= radius.usual_band:
        return initial_windows, matches
    matches = materialize(space.best(matches).drop("place"))
    score_upper_bound = F.sqrt(squared_norm() / F.pow(2, band)) * (
        space.longest * (1 + 1e-9)
    )
    remaining_windows = windows.filter(band > radius.usual_band).join(
        space.scores_to_beat(matches), "vec_id", "left"
    )
    remaining_windows = remaining_windows.filter(
        F.isnull("to_beat") | (score_upper_bound >= F.col("to_beat"))
    ).drop("to_beat")
    return initial_windows.union(remaining_windows), matches.union(
        search_windows(space, remaining_windows, candidates, segment_rows)
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    curve_count: int = NUM_CURVES,
    segment_rows: int = SEGMENT_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    A query never matches its own id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Rows with a null id are excluded, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Candidates are deduplicated, but each duplicate query gets its own results; an id with two
    different vectors counts as two rows. Shorter vectors are zero-padded. Other columns are ignored, and the result is
    empty if either input is empty.

    Args:
        queries, candidates: DataFrames with ``vec_id`` and ``embedding`` columns.
        target_recall: Fraction of the true neighbours to find, measured on at most ``NUM_PROBE_QUERIES`` queries.
        curve_count: Number of curves. More curves allow smaller windows, but each shuffles another copy of the vectors.
        segment_rows: Number of consecutive candidates on a curve that a task holds at once. Affects only performance.
        seed: Random seed for the projections and shifts.
    """
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    space = SearchSpace.of(
        select_finite_vectors(queries.filter(is_nonzero)),
        select_finite_vectors(candidates.filter(is_nonzero)),
        k,
    )
    curves = Curves.around(
        space.sample(space.candidates, CURVE_SAMPLE_SIZE)[1], curve_count, seed
    )
    return space.answers(plan_search(space, curves, target_recall, segment_rows)[1])
