"""Exact top-k inner product search with pivot-table pruning.

Candidates are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate; queries lie on its
equator. A larger inner product then means a smaller distance (Neyshabur and Srebro, ICML 2015). Each candidate's
distances to the pivots are precomputed. Their largest difference from the query's pivot distances is a lower bound on
the query-candidate distance, so candidates are scored in order of that bound until it exceeds the k-th best distance
(Micó, Oncina and Vidal, 1994).

The same bound prunes whole blocks. Candidates are grouped by their nearest pivots, and each group stores its range of
distances to each pivot. A query first probes the most promising blocks to get a search radius, and is then routed only
to blocks that may contain a candidate within that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.llm.vectors import (
    SearchSpace,
    to_list_array,
    to_matrix,
    select_finite_vectors,
    search_tiles,
)
from garimpo.plans.ordering import ascending_order, add_row_numbers
from garimpo.plans.scratch import materialize

NUM_PIVOTS = 32
PIVOT_SAMPLE_SIZE = 1024
BLOCK_ROWS = 16_384
# Region statistics are sent to every task, so consecutive blocks share a region to stay near this limit.
MAX_REGIONS = 16_384

# Distances on the sphere are at most 2, and are stored as 16-bit fixed-point integers.
_DISTANCE_SCALE = 16_000
# Truncating two distances, plus floating-point error, can inflate a bound by less than this many scaled units.
_DISTANCE_TOLERANCE = 2
_INT64_INFO = np.iinfo(np.int64)
_NUM_SORT_PIVOTS = 4
_INITIAL_PROBES = 2
_QUERY_BATCH_SIZE = 64


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Quantise each component as ``floor(scale * x)``. Non-finite components become null."""

    def quantise_component(value: Column) -> Column:
        return F.when(
            F.abs(value) < float("inf"), F.floor(scale * value.cast("double"))
        )

    return F.transform(vector, quantise_component)


@dataclass(frozen=True)
class Pivots:
    """Pivot points on the unit sphere, and the norm used to scale candidates into the unit ball."""

    points: np.ndarray
    longest: float

    @classmethod
    def farthest_first(
        cls, sample: np.ndarray, max_norm: float, count: int
    ) -> "Pivots":
        """Select pivots from the sampled candidates by farthest-first traversal, starting at the pole."""
        pool = _lift_to_unit_sphere(
            np.vstack([np.zeros(sample.shape[1]), sample]) / max_norm
        )
        selected, max_similarity = [0], pool @ pool[0]
        while len(selected) < min(count, len(pool)):
            selected.append(int(max_similarity.argmin()))
            max_similarity = np.maximum(max_similarity, pool @ pool[selected[-1]])
        return cls(pool[selected], max_norm)

    def table(self, candidates: np.ndarray) -> np.ndarray:
        """Return the distance from each candidate to each pivot."""
        return _cosine_to_scaled_distance(
            _lift_to_unit_sphere(candidates / self.longest) @ self.points.T
        ).astype(np.int16)

    def distances(self, query: np.ndarray) -> np.ndarray:
        """Return the distance from a query to each pivot."""
        return _cosine_to_scaled_distance(
            self.points[:, :-1] @ query / (np.linalg.norm(query) or 1)
        ).astype(np.int16)

    def may_overflow(self, query: np.ndarray) -> bool:
        return np.linalg.norm(query) * self.longest >= 2**62

    def radius(self, query: np.ndarray, score: int | None) -> float:
        """Return the radius containing all candidates that score at least ``score``, or infinity if it is None.

        A zero query ties with every candidate, and scores that overflow a long may tie too. Both disable pruning.
        """
        max_score = float(np.linalg.norm(query)) * self.longest
        return (
            float(_cosine_to_scaled_distance(score / max_score))
            if score is not None and 0 < max_score < 2**62
            else math.inf
        )


@dataclass(frozen=True)
class RegionStats:
    """The min, mean and max candidate distance to each pivot, per region (a range of consecutive blocks)."""

    first_blocks: np.ndarray
    last_blocks: np.ndarray
    least: np.ndarray
    mean: np.ndarray
    greatest: np.ndarray

    def _bounds(self, distances: np.ndarray) -> np.ndarray:
        return (
            np.maximum(self.least - distances, distances - self.greatest).max(
                axis=1, initial=0
            )
            - _DISTANCE_TOLERANCE
        )

    def most_promising(self, distances: np.ndarray) -> np.ndarray:
        """Return the first block of the few regions with the lowest bounds, breaking ties by similarity to the query."""
        dissimilarity = np.abs(self.mean - distances).sum(axis=1)
        return self.first_blocks[
            np.lexsort((dissimilarity, self._bounds(distances)))[:_INITIAL_PROBES]
        ]

    def others_within(self, distances: np.ndarray, radius: float) -> np.ndarray:
        """Return the blocks that may contain a candidate within ``radius``, excluding the ``most_promising`` ones."""
        in_range = self._bounds(distances) <= radius
        sizes = self.last_blocks[in_range] - self.first_blocks[in_range] + 1
        blocks = np.repeat(
            self.last_blocks[in_range] + 1 - sizes.cumsum(), sizes
        ) + np.arange(sizes.sum())
        return np.setdiff1d(blocks, self.most_promising(distances))


def _lift_to_unit_sphere(scaled_vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            scaled_vectors,
            np.sqrt(np.maximum(0, 1 - np.square(scaled_vectors).sum(axis=1))),
        ]
    )


def _cosine_to_scaled_distance(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.clip(2 - 2 * cosines, 0, 4)) * _DISTANCE_SCALE


def search_top_k(
    query: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    pivot_table: np.ndarray,
    pivots: Pivots,
    k: int,
    min_score: int | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of the top ``k`` vectors, and the number of vectors scored.

    ``pivot_table`` has one row per pivot. Vectors scoring below ``min_score`` may be omitted.
    """
    bounds = (
        np.abs(pivot_table - pivots.distances(query)[:, None]).max(axis=0)
        - _DISTANCE_TOLERANCE
    )
    order = np.argsort(bounds, kind="stable")
    may_overflow = pivots.may_overflow(query)
    best_ids = ids[:0]
    best_scores = ids[:0]
    num_scored = 0
    radius = pivots.radius(query, min_score)
    while num_scored < len(order) and bounds[order[num_scored]] <= radius:
        batch = order[num_scored : 2 * num_scored + 4 * k]
        batch = batch[bounds[batch] <= radius]
        if may_overflow:
            exact_scores = vectors[batch].astype(object) @ query.astype(object)
            scores = np.clip(exact_scores, _INT64_INFO.min, _INT64_INFO.max).astype(
                np.int64
            )
        else:
            scores = vectors.take(batch, axis=0) @ query
        num_scored = num_scored + len(batch)
        qualifies = scores >= (_INT64_INFO.min if min_score is None else min_score)
        if qualifies.any():
            best_ids = np.append(best_ids, ids[batch[qualifies]])
            best_scores = np.append(best_scores, scores[qualifies])
            top_indices = np.lexsort((best_ids, ~best_scores))[:k]
            best_ids = best_ids[top_indices]
            best_scores = best_scores[top_indices]
            if len(top_indices) == k:
                radius = pivots.radius(query, min_score := best_scores[-1])
    return best_ids, best_scores, num_scored


@dataclass(frozen=True)
class PivotIndex:
    """The materialized pivot table of a search space: each candidate with its pivot ``distances`` and ``block``."""

    space: SearchSpace
    pivots: Pivots
    rows: DataFrame
    regions: RegionStats
    block_rows: int

    @classmethod
    def of(
        cls,
        space: SearchSpace,
        pivot_count: int,
        block_rows: int,
        max_regions: int = MAX_REGIONS,
    ) -> Self:
        pivots = Pivots.farthest_first(
            space.sample(space.candidates, PIVOT_SAMPLE_SIZE)[1],
            space.longest,
            pivot_count,
        )
        width = space.width
        num_pivots = len(pivots.points)

        def add_pivot_distances(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                distances = pivots.table(to_matrix(batch["vector"], width))
                nearest = np.argsort(distances, axis=1, kind="stable")[
                    :, :_NUM_SORT_PIVOTS
                ]
                yield batch.append_column(
                    "distances", to_list_array(distances)
                ).append_column("nearest", to_list_array(nearest))

        schema = "vec_id long, vector array<long>, distances array<short>, nearest array<long>"
        distances_df = space.candidates.select(
            "vec_id", F.col("vector").cast("array<long>")
        ).mapInArrow(add_pivot_distances, schema)
        numbered_df = add_row_numbers(
            materialize(distances_df), ascending_order("nearest", "vec_id")
        ).rows

        def assign_bucket(max_rows: int) -> Column:
            """Number buckets of at most ``max_rows`` rows, starting a new one whenever the nearest pivot changes."""
            return F.expr(f"(position - 1) div {max_rows} + nearest[0]")

        region_rows = block_rows * max(
            1, math.ceil(space.candidate_count / block_rows / max_regions)
        )
        rows = numbered_df.withColumn("block", assign_bucket(block_rows))
        aggregates = (
            F.array(*(agg_fn(F.col("distances")[pivot]) for pivot in range(num_pivots)))
            for agg_fn in (F.min, F.avg, F.max)
        )
        stats_df = rows.groupBy(assign_bucket(region_rows).alias("region")).agg(
            F.min("block"), F.max("block"), *aggregates
        )
        _, first, last, *stats = stats_df.toArrow().sort_by("region").columns
        regions = RegionStats(
            first.to_numpy(),
            last.to_numpy(),
            *(to_matrix(stat, num_pivots, np.int16) for stat in stats),
        )
        return cls(
            space,
            pivots,
            rows.select("vec_id", "vector", "distances", "block"),
            regions,
            block_rows,
        )

    def visits(self, matches: DataFrame | None = None) -> DataFrame:
        """Return one row per query and ``block`` to probe.

        The first pass selects the most promising blocks. Given that pass's ``matches``, the second selects the
        remaining blocks that could improve on them.
        """
        pivots = self.pivots
        regions = self.regions
        width = self.space.width
        is_first_pass = matches is None

        def select_blocks(query: np.ndarray, min_score: int | None) -> np.ndarray:
            distances = pivots.distances(query)
            radius = pivots.radius(query, min_score)
            return (
                regions.most_promising(distances)
                if is_first_pass
                else regions.others_within(distances, radius)
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                chunk
                for batch in batches
                for chunk in pa.table(batch).to_batches(_QUERY_BATCH_SIZE)
            ):
                blocks = map(
                    select_blocks,
                    to_matrix(chunk["vector"], width, np.int64),
                    chunk["to_beat"].to_pylist(),
                )
                yield chunk.append_column(
                    "blocks", pa.array(list(blocks), pa.list_(pa.int64()))
                )

        queries_df = self.space.searches.select(
            "vec_id", F.col("vector").cast("array<long>")
        )
        if is_first_pass:
            queries_df = queries_df.withColumn("to_beat", F.lit(None).cast("long"))
        else:
            queries_df = queries_df.join(
                self.space.scores_to_beat(matches), "vec_id", "left"
            )
        routed_df = queries_df.mapInArrow(
            route_queries,
            "vec_id long, vector array<long>, to_beat long, blocks array<long>",
        )
        return (
            materialize(routed_df)
            .withColumn("block", F.explode("blocks"))
            .drop("blocks")
        )

    def search(self, probes: DataFrame) -> DataFrame:
        """Return the top matches of each probe. A block is replicated only once per ``block_rows`` queries."""
        pivots = self.pivots
        width = self.space.width
        k = self.space.depth

        def search_block(query_rows: pa.Table, block: pa.Table) -> pa.Table:
            vectors = to_matrix(block["vector"], width, np.int64)
            ids = block["vec_id"].to_numpy()
            pivot_table = np.ascontiguousarray(
                to_matrix(block["distances"], len(pivots.points), np.int16).T
            )
            queries = zip(
                to_matrix(query_rows["vector"], width, np.int64),
                query_rows["to_beat"].to_pylist(),
            )
            match_ids, scores, _ = zip(
                *(
                    search_top_k(query, vectors, ids, pivot_table, pivots, k, min_score)
                    for query, min_score in queries
                )
            )
            search_ids = np.repeat(
                query_rows["vec_id"].to_numpy(), list(map(len, match_ids))
            )
            return pa.table(
                {
                    "search_id": search_ids,
                    "vec_id": np.hstack(match_ids),
                    "score": np.hstack(scores),
                }
            )

        return search_tiles(
            probes, self.rows, ["block"], search_block, "long", self.block_rows
        )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivot_count: int = NUM_PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    A query never matches its own id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are
    returned. Rows with a null id, vector or component are dropped. Duplicate candidates count once, while duplicate
    queries each get results; rows with the same id but different vectors are distinct. Short or empty vectors are
    zero-padded, and scores are clamped to the range of a long. Other columns are ignored. The result is empty if
    either input is empty.

    Args:
        queries, candidates: Rows with ``vec_id`` and an integer ``embedding``; see ``quantise_vector``.
        pivot_count: Number of pivots, selected from at most ``PIVOT_SAMPLE_SIZE`` candidates. Affects only performance.
        block_rows: Approximate number of candidates a task holds in memory at once.
    """
    space = SearchSpace.of(
        select_finite_vectors(queries), select_finite_vectors(candidates), k
    )
    index = PivotIndex.of(space, pivot_count, block_rows)
    initial_matches = materialize(index.search(index.visits()))
    return space.answers(
        initial_matches.union(index.search(index.visits(initial_matches)))
    )
