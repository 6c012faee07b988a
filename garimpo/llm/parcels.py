"""Compressed payloads of non-negative integer columns, shuffled between text blocks and model shards."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from garimpo.llm.texts import is_run_start, slice_by_size

PAYLOAD_SCHEMA = "shard int, entries long, parcel binary"

_ENTRIES_PER_BATCH = 2**19

ShardLookup = Callable[[np.ndarray], Sequence[np.ndarray]]


def iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal values."""
    starts = np.flatnonzero(is_run_start(values)).tolist()
    return zip(values[starts].tolist(), map(slice, starts, [*starts[1:], len(values)]))


def encode_payloads(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Encode one payload per run of rows with the same shard. Values are split into byte planes to compress better."""
    width = max(int(column.max(initial=0)) for column in columns).bit_length() // 8 + 1
    as_bytes = (
        column.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
        for column in columns
    )
    planes = np.concatenate([column.T[:width] for column in as_bytes])
    compress = zstandard.ZstdCompressor(1).compress
    header = bytes([len(columns), width])
    runs = iter_equal_runs(shards)
    rows = [
        (shard, run.stop - run.start, header + compress(planes[:, run].tobytes()))
        for shard, run in runs
    ]
    row_type = pa.struct(
        {"shard": pa.int32(), "entries": pa.int64(), "parcel": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def pack(*columns: np.ndarray) -> bytes:
    """Encode columns as a single payload. The columns must have at least one row."""
    return encode_payloads(np.zeros(len(columns[0]), np.int8), *columns)["parcel"][
        0
    ].as_py()


def decode_payload(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload[2:]), np.uint8).reshape(
        payload[0], payload[1], -1
    )
    return sum(
        planes[:, byte_index].astype(np.int64) << 8 * byte_index
        for byte_index in range(payload[1])
    )


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the decoded columns of each payload."""
    return (
        decode_payload(value.as_py()) for batch in batches for value in batch["parcel"]
    )


def iter_row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because rows can be large."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def query_shards(
    blocks: DataFrame,
    build_requests: Callable[[dict], Sequence[np.ndarray]],
    open_shard: Callable[[int], ShardLookup],
    build_result: Callable[[dict, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group all blocks' lookup requests by shard, open each shard once, and join the responses back to the blocks.

    Args:
        blocks: Materialized rows, each with a unique ``block`` number.
        build_requests: Returns a block's requests (at least one) as ascending shard ids followed by other columns.
        open_shard: Returns a shard's lookup function, which maps request columns to response columns.
        build_result: Builds rows matching ``schema`` from a block and its responses, which are in request order.
    """

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_dicts(batches):
            payloads = encode_payloads(*build_requests(block))
            yield payloads.append_column(
                "block", pa.repeat(block["block"], len(payloads))
            )

    def query_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        lookup = open_shard(key[0].as_py())
        for batch in batches:
            for chunk in slice_by_size(
                batch,
                np.append(0, batch["entries"].to_numpy().cumsum()),
                _ENTRIES_PER_BATCH,
            ):
                row_indices = np.repeat(
                    np.arange(len(chunk)), chunk["entries"].to_numpy()
                )
                payloads = encode_payloads(
                    row_indices, *lookup(np.hstack(list(unpacked([chunk]))))
                )
                yield pa.record_batch(
                    {
                        "block": chunk["block"],
                        "shard": chunk["shard"],
                        "parcel": payloads["parcel"],
                    }
                )

    def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        sorted_batches = responses.sort_by("shard").to_batches()
        return pa.table(
            build_result(
                block.to_pylist()[0], np.hstack(list(unpacked(sorted_batches)))
            )
        )

    requests = blocks.mapInArrow(encode_requests, f"{PAYLOAD_SCHEMA}, block long")
    responses = requests.groupBy("shard").applyInArrow(
        query_shard, "block long, shard int, parcel binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(merge_responses, schema)
    )
