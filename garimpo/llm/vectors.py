"""Shared helpers for the two inner-product searches: input validation, query-candidate tiling and the top-k merge.

Both deduplicate the query vectors, retrieve k + 1 neighbours for each, and join the results back to all queries with
that vector. Likewise, among candidates with identical vectors only the smallest ids can appear in a result. A vector
repeated across a third of the table therefore adds almost no cost.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from garimpo.plans.concurrency import run_concurrently
from garimpo.plans.joins import MIN_HOT_KEY_ROWS, find_hot_keys, salted_join
from garimpo.plans.scratch import materialize, materialize_with_metrics

MATCH_SCHEMA = "search_id long, vec_id long, score {score_type}"


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with a non-null id and only finite ``embedding`` components."""
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid_df = df.filter(F.isnotnull("vec_id") & is_finite)
    return valid_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(list_array), width), dtype)
    matrix[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def _with_vector_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("key", F.xxhash64("vector"))


@dataclass(frozen=True)
class SearchSpace:
    """The materialized inputs of a vector search.

    Attributes:
        queries: All valid queries.
        searches: Queries deduplicated by vector, with the number of occurrences in ``copies``.
        hot_keys: Hashes of the few vectors shared by a very large number of queries.
        candidates: Rows that can appear in a result, ``candidate_count`` in total.
        depth: Matches to retrieve per search: k + 1, since a query may match its own row.
        width: Maximum dimension of any vector.
        longest: Maximum L2 norm of any candidate.
    """

    queries: DataFrame
    searches: DataFrame
    hot_keys: Sequence[int]
    candidates: DataFrame
    candidate_count: int
    depth: int
    width: int
    longest: float

    @classmethod
    def of(cls, queries: DataFrame, candidates: DataFrame, k: int) -> "SearchSpace":
        distinct_queries = queries.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
        )
        id_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
        pruned_candidates = (
            candidates.withColumn("place", id_rank)
            .filter(F.col("place") <= k + 1)
            .drop("place")
            .distinct()
        )
        norm_squared = squared_norm()
        width = F.max(F.size("vector"))
        hot_key_count = F.count_if(F.col("copies") >= MIN_HOT_KEY_ROWS)
        (searches, query_metrics), (stored_candidates, candidate_metrics) = (
            run_concurrently(
                queries.sparkSession,
                [
                    lambda: materialize_with_metrics(
                        distinct_queries, width=width, frequent=hot_key_count
                    ),
                    lambda: materialize_with_metrics(
                        pruned_candidates,
                        width=width,
                        count=F.count("*"),
                        squares=F.max(norm_squared),
                    ),
                ],
            )
        )
        hot_keys = (
            find_hot_keys(_with_vector_hash(searches), "key", F.col("copies"))
            if query_metrics["frequent"]
            else []
        )
        max_width = max(query_metrics["width"] or 1, candidate_metrics["width"] or 1)
        return cls(
            queries,
            searches,
            hot_keys,
            stored_candidates,
            candidate_metrics["count"],
            k + 1,
            max_width,
            (candidate_metrics["squares"] or 1) ** 0.5,
        )

    def sample(self, df: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Collect the ids and vectors of a pseudo-random sample of at most ``size`` rows."""
        sampled = (
            df.select("vec_id", "vector")
            .orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(size)
            .toArrow()
        )
        return sampled["vec_id"].to_numpy(), to_matrix(sampled["vector"], self.width)

    def best(self, matches: DataFrame) -> DataFrame:
        """Return the top ``depth`` distinct matches per search. Spark also applies the limit before the shuffle."""
        window = Window.partitionBy("search_id").orderBy(F.desc("score"), "vec_id")
        return (
            matches.withColumn("place", F.dense_rank().over(window))
            .filter(F.col("place") <= self.depth)
            .distinct()
        )

    def scores_to_beat(self, matches: DataFrame) -> DataFrame:
        """Return the ``vec_id`` of each search with ``depth`` matches, and the score at that rank as ``to_beat``."""
        cutoff_matches = self.best(matches).filter(F.col("place") == self.depth)
        return cutoff_matches.groupBy(F.col("search_id").alias("vec_id")).agg(
            F.min("score").alias("to_beat")
        )

    def answers(self, matches: DataFrame) -> DataFrame:
        """Return each query's top matches, excluding itself, as ``query_id``, ``rank``, ``vec_id`` and ``score``."""
        sorted_matches = F.sort_array(
            F.collect_list(F.struct("place", "vec_id", "score"))
        ).alias("found")
        matches_by_search = (
            self.best(matches)
            .groupBy(F.col("search_id").alias("vec_id"))
            .agg(sorted_matches)
        )
        matches_by_vector = _with_vector_hash(
            self.searches.join(matches_by_search, "vec_id").select("vector", "found")
        )
        queries = _with_vector_hash(
            self.queries.withColumnRenamed("vec_id", "query_id")
        )
        matches_by_query = salted_join(
            queries, matches_by_vector, ["vector", "key"], self.hot_keys, "query_id"
        )
        neighbours = F.slice(
            F.filter("found", lambda match: match["vec_id"] != F.col("query_id")),
            1,
            self.depth - 1,
        )
        exploded = matches_by_query.select("query_id", F.posexplode(neighbours))
        return exploded.select(
            "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
        )


def search_tiles(
    searches: DataFrame,
    candidates: DataFrame,
    cell_columns: Sequence[str],
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    searches_per_tile: int,
) -> DataFrame:
    """Apply ``search_fn`` to each tile: about ``searches_per_tile`` of a cell's searches and all its candidates."""
    tile_counts = materialize(
        searches.groupBy(*cell_columns).agg(
            F.ceil(F.count("*") / searches_per_tile).alias("tiles")
        )
    )
    tiled_searches = searches.join(tile_counts, list(cell_columns)).withColumn(
        "tile", F.pmod(F.xxhash64("vec_id"), "tiles")
    )
    tiled_candidates = candidates.join(tile_counts, list(cell_columns))
    tiled_candidates = tiled_candidates.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )

    # This stage is compute-bound, so set the partition count explicitly to stop AQE from coalescing by size.
    tile_keys = [*cell_columns, "tile"]
    num_partitions = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.toDF(*df.columns).repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (tiled_searches, tiled_candidates)
    )
    return left.cogroup(right).applyInArrow(
        search_fn, MATCH_SCHEMA.format(score_type=score_type)
    )
