"""Encode and query one shard of an n-gram trie with Elias-Fano levels (Pibiri and Venturini, SIGIR 2017).

A level stores the last words of its n-grams, grouped by context. Monotone pointers mark where each context's words
begin. Each word id is offset by a base derived from the previous context's last value, which makes the whole level
monotone too. A word is then found by a successor search relative to its context's base.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from garimpo.llm.elias_fano import EliasFano, PackedInts
from garimpo.llm.texts import is_run_start

# Probabilities are quantised to this many steps per factor of two, for a relative error of at most 1.1%.
_STEPS_PER_OCTAVE = 32


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return PackedInts.encode(
        np.rint(-np.log2(probabilities) * _STEPS_PER_OCTAVE).astype(np.int64)
    )


def dequantise(codes: np.ndarray) -> np.ndarray:
    return np.exp2(codes / -_STEPS_PER_OCTAVE)


class Smoothing(NamedTuple):
    """Interpolated absolute discounting, with a prior that down-weights rare contexts.

    P(word | context) = share(context, word) + backoff(context) * P(word | shorter context).

    Attributes:
        discount: The amount subtracted from every n-gram count. Must be below 1.
        prior: A pseudo-count added to each context and assigned entirely to the lower-order distribution.
    """

    discount: float = 0.9
    prior: float = 1.0

    def share(self, counts: np.ndarray, context_counts: np.ndarray | int) -> np.ndarray:
        return np.maximum(counts - self.discount, 0) / (context_counts + self.prior)

    def backoff(
        self, successor_counts: np.ndarray | int, context_counts: np.ndarray | int
    ) -> np.ndarray:
        return (self.prior + self.discount * successor_counts) / (
            context_counts + self.prior
        )


class TrieLevel(NamedTuple):
    """The sorted distinct prefixes of one length, and the index of each n-gram's prefix node."""

    parents: np.ndarray
    words: np.ndarray
    node_of_ngram: np.ndarray


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique`` with its inverse, using a plain sort (three times faster) if key and index fit in 64 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.unique(keys, return_inverse=True)
    packed = np.sort((keys << index_bits | np.arange(len(keys))).view(np.uint64))
    sorted_keys = (packed >> index_bits).view(np.int64)
    inverse = np.empty(len(keys), np.int32)
    is_new = is_run_start(sorted_keys)
    inverse[packed.view(np.int64) & ((1 << index_bits) - 1)] = (
        np.cumsum(is_new, dtype=np.int32) - 1
    )
    return sorted_keys[is_new], inverse


def build_prefix_levels(columns: Sequence[np.ndarray]) -> list[TrieLevel]:
    """Build the trie levels for n-grams given as one array of non-negative ids per word position."""
    levels = []
    nodes = np.zeros(len(columns[0]), np.int32)
    for words in columns:
        word_bits = int(words.max(initial=0)).bit_length()
        keys, nodes = _unique_with_inverse(nodes.astype(np.int64) << word_bits | words)
        levels.append(
            TrieLevel(
                (keys >> word_bits).astype(np.int32),
                keys & ((1 << word_bits) - 1),
                nodes,
            )
        )
    return levels


def sum_ngram_counts(
    columns: Sequence[np.ndarray], counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the sorted distinct n-grams as one array per word position, followed by their summed counts."""
    levels = build_prefix_levels(columns)
    aggregated = [np.bincount(levels[-1].node_of_ngram, counts).astype(np.int64)]
    nodes = slice(None)
    for level in reversed(levels):
        aggregated.insert(0, level.words[nodes])
        nodes = level.parents[nodes]
    return aggregated


def encode_trie(
    levels: Sequence[TrieLevel],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    smoothing: Smoothing,
) -> Iterator[np.ndarray]:
    """Yield the sections of a shard: pointers, words, shares and backoffs for each level.

    A first word's n-grams can span several shards, so its own share and backoff are stored with the vocabulary.
    """
    totals = [
        first_word_counts,
        *(np.bincount(level.node_of_ngram, counts) for level in levels[1:]),
    ]
    successor_counts = [np.bincount(level.parents) for level in levels]
    for depth, level in enumerate(levels):
        pointers = np.concatenate([[0], np.cumsum(successor_counts[depth])])
        base_increments = level.words[pointers[1:] - 1] + 1
        yield EliasFano.encode(pointers)
        yield EliasFano.encode(
            (np.cumsum(base_increments) - base_increments)[level.parents] + level.words
        )
        yield quantise(
            smoothing.share(totals[depth], totals[depth - 1][level.parents])
            if depth
            else np.ones(0)
        )
        is_context = 0 < depth < len(levels) - 1
        yield quantise(
            smoothing.backoff(successor_counts[depth + 1], totals[depth])
            if is_context
            else np.ones(0)
        )


class StoredLevel(NamedTuple):
    """One encoded level of a shard, queried in place."""

    pointers: EliasFano
    words: EliasFano
    shares: PackedInts
    backoffs: PackedInts

    def children(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each context and word, or -1 if absent. Fastest when equal contexts are adjacent."""
        is_new = is_run_start(contexts)
        run_contexts = contexts[is_new]
        run_indices = np.cumsum(is_new) - 1
        starts = self.pointers[run_contexts]
        ends = self.pointers[run_contexts + 1]
        bases = (self.words[np.maximum(starts, 1) - 1] + 1) * (starts > 0)
        nodes, is_equal = self.words.successor(bases[run_indices] + words)
        return np.where(is_equal & (nodes < ends[run_indices]), nodes, -1)


def read_trie(sections: Sequence[np.ndarray]) -> list[StoredLevel]:
    codecs = (EliasFano, EliasFano, PackedInts, PackedInts)
    return [
        StoredLevel(
            *(codec(section) for codec, section in zip(codecs, sections[start:]))
        )
        for start in range(0, len(sections), len(codecs))
    ]


def allocate_codes(levels: Sequence[TrieLevel]) -> list[np.ndarray]:
    """Allocate arrays for each node's share code plus one and its backoff code, from bigrams up. Unseen nodes stay zero."""
    return [np.zeros((2, len(level.words)), np.int16) for level in levels[1:]]


def lookup_codes(
    trie: Sequence[StoredLevel],
    first_words: np.ndarray,
    levels: Sequence[TrieLevel],
    node_range: slice,
    codes: list[np.ndarray],
) -> None:
    """Fill ``codes`` in place for all descendants of a range of first-level nodes whose words are in this shard."""
    root, *deeper_levels = trie
    nodes = root.children(np.zeros(len(first_words), np.int64), first_words)
    for stored_level, level, (shares, backoffs) in zip(
        deeper_levels, levels[1:], codes
    ):
        parent_bounds = np.array(
            [node_range.start, node_range.stop], level.parents.dtype
        )
        node_range = slice(*np.searchsorted(level.parents, parent_bounds))
        nodes = nodes[level.parents[node_range] - parent_bounds[0]]
        active = np.flatnonzero(nodes >= 0)
        nodes[active] = stored_level.children(
            nodes[active], level.words[node_range][active]
        )
        found = np.flatnonzero(nodes >= 0)
        shares[node_range][found] = stored_level.shares[nodes[found]] + 1
        if stored_level is not deeper_levels[-1]:
            backoffs[node_range][found] = stored_level.backoffs[nodes[found]]


def gather_ngram_codes(
    levels: Sequence[TrieLevel], codes: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return each level's share and backoff codes, aligned with the n-grams that the levels were built from."""
    return [
        column[level.node_of_ngram]
        for level, level_codes in zip(levels[1:], codes)
        for column in level_codes
    ]
