"""Vectorised byte-pair encoding (BPE) merges, applied in rounds over padded matrices.

Pieces of similar length form the rows of a token id matrix. A parallel matrix holds the merge rank of each token with
its right neighbour. In each round, every row merges its leftmost minimum-rank pair and shifts left to close the gap.
Only the two pairs adjacent to the new token are looked up again, and rows with no merges left are dropped.

A merge cannot span two bytes that are never adjacent in any token, so pieces are first split into separate rows at
those boundaries. This keeps rows narrow for scripts that are written without spaces.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from garimpo.llm.texts import byte_view, is_run_start

PAD = -1
NO_RANK = np.iinfo(np.int32).max
# A round is linear in the row width, so wider rows apply all rounds of one rank in a single step. The ids are the same.
MAX_MATRIX_WIDTH = 512

_MAX_CELLS_PER_BATCH = 2**20
_EMPTY_SLOT = np.uint64(2**63)
# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairRankTable:
    """An open-addressing hash table from a pair of token ids to its merge rank, which is also the merged token's id.

    ``can_meet[a, b]`` is true if some pair has a left token ending in byte ``a`` and a right token starting with ``b``.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        pairs = [
            (
                ranks[token[:split]],
                ranks[token[split:]],
                rank,
                token[split - 1],
                token[split],
            )
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged, last_byte, first_byte = (
            np.array(pairs, np.int32).reshape(-1, 5).T
        )
        self.can_meet = np.zeros((256, 256), bool)
        self.can_meet[last_byte, first_byte] = True

        self._bits = (4 * len(pairs) + 1).bit_length()
        self._keys, self._ranks = np.full(2**self._bits, _EMPTY_SLOT), np.full(
            2**self._bits, NO_RANK, np.int32
        )
        keys, slots = self._keys_and_slots(left, right)
        while len(keys):
            is_free = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)
            merged = merged[~inserted]

    def _keys_and_slots(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.uint64) << 32 | right.astype(np.uint32)).ravel()
        return keys, (keys * _HASH_MULTIPLIER >> 64 - self._bits).astype(np.intp)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, or ``NO_RANK`` if it does not form a token or either side is ``PAD``."""
        keys, slots = self._keys_and_slots(left, right)
        probing = np.arange(len(keys))
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys != _EMPTY_SLOT)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)


def _merge_leftmost(
    tokens: np.ndarray,
    ranks: np.ndarray,
    col: np.ndarray,
    min_rank: np.ndarray,
    pairs: PairRankTable,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one round: merge the pair at ``col`` in every row, shrinking both matrices by one column."""
    is_unshifted = np.arange(tokens.shape[1] - 1) <= col[:, None]
    row = np.arange(len(tokens))
    tokens, ranks = (
        np.where(is_unshifted, matrix[:, :-1], matrix[:, 1:])
        for matrix in (tokens, ranks)
    )
    tokens[row, col] = min_rank
    ranks[row, col - 1] = pairs.of(tokens[row, col - 1], min_rank)
    ranks[row, col] = pairs.of(min_rank, tokens[row, col + 1])
    return tokens, ranks


def _find_min_rank_merges(
    tokens: np.ndarray, ranks: np.ndarray, min_rank: np.ndarray, pairs: PairRankTable
) -> np.ndarray:
    """Return the flat indexes of the cells that consecutive rounds would merge at each row's minimum rank.

    Those rounds merge the pairs of that rank from left to right, stopping once a merge creates a lower-rank pair.
    """
    cell = np.flatnonzero(ranks == min_rank[:, None])
    run_start = np.maximum.accumulate(
        np.where(is_run_start(cell - np.arange(len(cell))), cell, 0)
    )
    cell = cell[(cell - run_start) % 2 == 0]

    row = cell // tokens.shape[1]
    merged = ranks.take(cell)
    left = np.where(np.diff(cell, prepend=-2) == 2, merged, tokens.take(cell - 1))
    creates_lower_rank = (
        np.minimum(pairs.of(left, merged), pairs.of(merged, tokens.take(cell + 2)))
        < merged
    )
    prior_lower_ranks = creates_lower_rank.cumsum() - creates_lower_rank
    return cell[prior_lower_ranks == prior_lower_ranks[row.searchsorted(row)]]


def _merge_min_rank(
    tokens: np.ndarray, ranks: np.ndarray, min_rank: np.ndarray, pairs: PairRankTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all consecutive rounds at each row's minimum rank in a single step."""
    row, col = np.divmod(
        _find_min_rank_merges(tokens, ranks, min_rank, pairs), tokens.shape[1]
    )
    keep_mask = np.ones(tokens.shape, bool)
    keep_mask[row, col + 1] = False
    sizes = tokens.shape[1] - np.bincount(row)
    is_filled = np.arange(sizes.max(), dtype=np.int32) < sizes[:, None].astype(np.int32)
    compacted = tokens[keep_mask], ranks[keep_mask]
    tokens, ranks = (
        np.full(is_filled.shape, fill_value, np.int32) for fill_value in (PAD, NO_RANK)
    )
    tokens[is_filled], ranks[is_filled] = compacted

    col -= np.arange(len(row)) - row.searchsorted(row)
    tokens[row, col] = min_rank[row]
    changed_cols = np.stack([col - 1, col])
    ranks[row, changed_cols] = pairs.of(
        tokens[row, changed_cols], tokens[row, changed_cols + 1]
    )
    return tokens, ranks


def _merge_rows(tokens: np.ndarray, pairs: PairRankTable, is_wide: bool) -> np.ndarray:
    """Merge every row to completion. Rows must start and end with ``PAD``, so a merged pair always has neighbours."""
    result, rows = np.full_like(tokens, PAD), np.arange(len(tokens))
    ranks = pairs.of(tokens, np.roll(tokens, -1, axis=1))
    while True:
        col = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(rows)), col]
        if not (is_active := min_rank != NO_RANK).all():
            result[rows[~is_active], : tokens.shape[1]] = tokens[~is_active]
            rows, tokens, ranks, col, min_rank = (
                values[is_active] for values in (rows, tokens, ranks, col, min_rank)
            )
        if not len(rows):
            return result
        if is_wide:
            tokens, ranks = _merge_min_rank(tokens, ranks, min_rank, pairs)
        else:
            tokens, ranks = _merge_leftmost(tokens, ranks, col, min_rank, pairs)


def _bucket_by_size(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indexes for each matrix, bucketed so that row sizes differ by less than 20%."""
    buckets = np.ceil(4 * np.log2(sizes)).astype(np.uint8)
    for rows in (np.flatnonzero(buckets == bucket) for bucket in np.unique(buckets)):
        batch_size = max(1, _MAX_CELLS_PER_BATCH // (sizes[rows].max() + 2))
        yield from np.split(rows, range(batch_size, len(rows), batch_size))


def _find_row_boundaries(
    data: np.ndarray, piece_offsets: np.ndarray, pairs: PairRankTable
) -> np.ndarray:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~pairs.can_meet[data[:-1], data[1:]]
    is_boundary[piece_offsets] = True
    return np.flatnonzero(is_boundary)


def merge_pieces(
    pieces: pa.Array, pairs: PairRankTable, widest: int = MAX_MATRIX_WIDTH
) -> pa.ListArray:
    """Apply BPE merges to each piece's bytes until no adjacent pair forms a token, and return the token ids."""
    data, piece_offsets = byte_view(pieces)
    row_offsets = _find_row_boundaries(data, piece_offsets, pairs)
    sizes = np.diff(row_offsets)
    symbols = np.append(pairs.of_byte[data], np.int32(PAD))
    result = np.full(len(data), PAD, np.int32)
    for rows in _bucket_by_size(sizes):
        width = sizes[rows].max()
        columns = np.arange(-1, width + 1)
        starts = row_offsets[rows, None]
        tokens = symbols[
            np.where(
                (columns >= 0) & (columns < sizes[rows, None]), starts + columns, -1
            )
        ]
        merged = _merge_rows(tokens, pairs, width > widest)
        is_token = merged != PAD
        result[(starts + columns[: merged.shape[1]])[is_token]] = merged[is_token]
    token_idx = np.flatnonzero(result != PAD)
    return pa.ListArray.from_arrays(
        token_idx.searchsorted(piece_offsets).astype(np.int32), result[token_idx]
    )
