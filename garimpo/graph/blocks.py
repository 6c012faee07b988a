"""Array steps that graph jobs run inside tasks, each on one bounded block of edges."""

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# These functions travel with the task, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _dictionary_encode(*columns: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct names in the columns, and each value's index among them."""
    encoded = pa.concat_arrays(
        [chunk for column in columns for chunk in column.chunks]
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _rebatch(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables that stop growing at ``block_rows``."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= block_rows:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def min_component_labels(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each node number, the lowest one it is connected to, by hooking and pointer jumping."""
    lowest = np.arange(node_count)
    while len(left):
        np.minimum.at(lowest, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := lowest[lowest], lowest):
            lowest = jumped
        apart = lowest[left] != lowest[right]
        left = lowest[left[apart]]
        right = lowest[right[apart]]
    return lowest


def label_within_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Label each node of a block with the lowest-ticket node that the block's own edges connect it to."""
    for edges in _rebatch(batches, block_rows):
        names, ends = _dictionary_encode(edges["src"], edges["dst"])
        tickets = np.empty(len(names), np.int64)
        tickets[ends] = np.concatenate(
            [edges["src_ticket"].to_numpy(), edges["dst_ticket"].to_numpy()]
        )
        by_ticket = np.argsort(tickets, kind="stable")
        left, right = np.split(np.argsort(by_ticket)[ends], 2)
        names = names.take(by_ticket)
        yield pa.record_batch(
            {
                "node": names,
                "label": names.take(min_component_labels(len(names), left, right)),
            }
        )


def shortest_paths(edges: pa.Table, portals: pa.Table, portals_only: bool) -> pa.Table:
    """The fewest ``steps`` to the block's nodes, or only its portals, counted on from the portals'; null if no way."""
    names, ends = _dictionary_encode(edges["src"], edges["dst"], portals["node"])
    ends, gates = np.split(ends, [2 * len(edges)])
    by_node = np.argsort(ends, kind="stable")
    neighbours = np.roll(ends, len(edges))[by_node].tolist()
    firsts = np.searchsorted(ends[by_node], np.arange(len(names) + 1)).tolist()

    steps = [None] * len(names)
    queue = sorted(
        entry
        for entry in zip(portals["steps"].to_pylist(), gates.tolist())
        if entry[0] is not None
    )
    while queue:
        distance, node = heapq.heappop(queue)
        if steps[node] is None:
            steps[node] = distance
            for neighbour in neighbours[firsts[node] : firsts[node + 1]]:
                if steps[neighbour] is None:
                    heapq.heappush(queue, (distance + 1, neighbour))
    block = pa.repeat(edges["block"][0], len(names))
    found = pa.table(
        {"block": block, "node": names, "steps": pa.array(steps, pa.int64())}
    )
    return found.take(gates) if portals_only else found
