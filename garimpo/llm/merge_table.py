"""Byte-pair encoding of words by dynamic programming over their prefixes.

Any prefix of a BPE encoding is itself the encoding of its text. So each prefix of a word has exactly one valid last
token: the one that ends there and that BPE would not merge with the last token of the preceding prefix. An automaton
lists the tokens that are suffixes of each prefix, a pairwise compatibility check selects the valid one, and the ids are
recovered by backtracking. No merge is ever applied, and the running time is linear even for a word of millions of
characters (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

# Byte-level words never contain a plain space, so it is safe to use as the end-of-word marker.
_END_OF_WORD = " "
_SYMBOL_BITS, _TOKEN_BITS = 16, 24
_NO_MERGE_RANK = 1 << _TOKEN_BITS
# Words are vectorized one position at a time. That is not worth the overhead for the few words longer than this.
_MAX_VECTORIZED_SYMBOLS = 256


class SuffixAutomaton:
    """An Aho-Corasick automaton over the token strings.

    ``longest`` maps a state to its longest matching token, and ``shorter`` maps a token to its next shorter suffix token.
    """

    def __init__(self, token_by_text: Mapping[str, int], token_count: int):
        prefixes = sorted(
            {text[:end] for text in token_by_text for end in range(len(text) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def find_longest_suffix(text: str, lookup: Mapping[str, int]) -> int:
            return next(
                (
                    lookup[text[start:]]
                    for start in range(len(text) + 1)
                    if text[start:] in lookup
                ),
                -1,
            )

        # The n-th edge leads to state n + 1.
        self._edges = pd.Index(
            [
                states[prefix[:-1]] << _SYMBOL_BITS | ord(prefix[-1])
                for prefix in prefixes[1:]
            ]
        )
        self._fallback = np.array(
            [find_longest_suffix(prefix[1:], states) for prefix in prefixes], np.int32
        )
        self.longest = np.array(
            [find_longest_suffix(prefix, token_by_text) for prefix in prefixes],
            np.int32,
        )
        self.shorter = np.full(token_count, -1, np.int32)
        self.shorter[list(token_by_text.values())] = self.longest[
            self._fallback[[states[text] for text in token_by_text]]
        ]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each state and symbol, following failure links where no edge matches."""
        next_states = (
            self._edges.get_indexer(states.astype(np.int64) << _SYMBOL_BITS | symbols)
            + 1
        )
        if len(unmatched := np.flatnonzero((next_states == 0) & (states != 0))):
            next_states[unmatched] = self.step(
                self._fallback[states[unmatched]], symbols[unmatched]
            )
        return next_states


class MergeTable:
    """A BPE vocabulary with tokens numbered by rank: first the alphabet, then the result of each merge in order.

    Args:
        model: The BPE model of a tokenizer definition.
        reserved_ids: Characters outside the alphabet, each encoded as a standalone word with the given id.
    """

    def __init__(self, model: dict, reserved_ids: Mapping[str, int]):
        suffix = model.get("end_of_word_suffix") or ""
        vocabulary = model["vocab"] | {
            character + suffix: token_id for character, token_id in reserved_ids.items()
        }
        alphabet = [token for token in vocabulary if token[1:] in ("", suffix)]
        ranks = {token: rank for rank, token in enumerate(alphabet)}
        token_texts = [
            token[0] + _END_OF_WORD if token[1:] else token for token in alphabet
        ]
        merge_pairs = []
        for left, right in (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ):
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} must make a new token from earlier ones."
                )
            ranks[left + right] = len(token_texts)
            merge_pairs.append((ranks[left], ranks[right]))
            token_texts.append(token_texts[ranks[left]] + token_texts[ranks[right]])

        self._word_end = _END_OF_WORD if suffix else ""
        self._first_merged = len(alphabet)
        self._ids = np.array([vocabulary[token] for token in ranks], np.int32)
        self._lengths = np.array([len(text) for text in token_texts], np.int32)
        self._lefts, self._rights = (
            np.array(merge_pairs, np.int64).reshape(-1, 2).T.copy()
        )
        self._merges = pd.Index(self._lefts << _TOKEN_BITS | self._rights)

        # A token that is not the encoding of its own text can never be produced.
        reachable = [True] * len(alphabet)
        valid_merge_mask = self._stay_apart(
            self._lefts, self._rights, np.arange(len(alphabet), len(ranks))
        )
        for (left, right), is_valid in zip(merge_pairs, valid_merge_mask):
            reachable.append(is_valid and reachable[left] and reachable[right])
        self._suffixes = SuffixAutomaton(
            {text: rank for rank, text in enumerate(token_texts) if reachable[rank]},
            len(ranks),
        )

    def _stay_apart(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check for each token pair that encoding its text applies no merge below ``rank_limit`` across the boundary.

        Repeatedly splits the more recently merged token, which visits every pair that is ever adjacent at the boundary.
        """
        is_compatible, pending = np.ones(len(left), bool), np.arange(len(left))
        while len(pending):
            merge_indices = self._merges.get_indexer(left << _TOKEN_BITS | right)
            crosses_boundary = (merge_indices >= 0) & (
                merge_indices + self._first_merged < rank_limit
            )
            is_compatible[pending[crosses_boundary]] = False
            last_merge = np.maximum(left, right) - self._first_merged
            active = np.flatnonzero(~crosses_boundary & (last_merge >= 0))
            pending, left, right, last_merge = (
                column[active] for column in (pending, left, right, last_merge)
            )
            # Equal-rank merges apply left to right, so one at the boundary precedes one within the right token.
            split_left = left > right
            rank_limit = np.where(split_left, left, right + 1)
            left, right = np.where(
                split_left, self._rights[last_merge], left
            ), np.where(split_left, right, self._lefts[last_merge])
        return is_compatible

    def _settle_together(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        last_tokens: np.ndarray,
    ) -> None:
        """Fill ``last_tokens`` in place with the last token of every prefix, vectorized across a batch of words."""
        positions = starts
        states = np.zeros(len(starts), np.int64)
        while len(positions):
            states = self._suffixes.step(states, symbols[positions])
            pending = positions
            candidates = self._suffixes.longest[states]
            word_starts = starts
            while len(pending):
                last_tokens[pending] = candidates
                previous_ends = pending - self._lengths[candidates]
                non_initial = np.flatnonzero(previous_ends >= word_starts)
                pair_indices, unique_pairs = pd.factorize(
                    last_tokens[previous_ends[non_initial]] << _TOKEN_BITS
                    | candidates[non_initial]
                )
                rejected = non_initial[
                    ~self._stay_apart(*np.divmod(unique_pairs, _NO_MERGE_RANK))[
                        pair_indices
                    ]
                ]
                pending = pending[rejected]
                candidates = self._suffixes.shorter[candidates[rejected]]
                word_starts = word_starts[rejected]
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            states = states[active]
            starts = starts[active]
            ends = ends[active]

    def _settle_alone(self, symbols: np.ndarray) -> list[int]:
        """Return the last token of every prefix of a single long word."""
        # A state depends on at most one token's length of text, so all positions can be iterated to a fixed point at once.
        states = np.zeros(len(symbols), np.int64)
        while not np.array_equal(
            states,
            next_states := self._suffixes.step(np.append(0, states[:-1]), symbols),
        ):
            states = next_states
        is_compatible = cache(
            lambda left, right: self._stay_apart(np.array([left]), np.array([right]))[0]
        )
        last_tokens = self._suffixes.longest[states].tolist()
        lengths = memoryview(self._lengths)
        for position, token in enumerate(last_tokens):
            while position >= lengths[token] and not is_compatible(
                last_tokens[position - lengths[token]], token
            ):
                token = last_tokens[position] = int(self._suffixes.shorter[token])
        return last_tokens

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each byte-level word. Words must be non-empty."""
        symbols = np.frombuffer(
            self._word_end.join([*words, ""]).encode("utf-16-le"), "<u2"
        )
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + len(self._word_end)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        last_tokens = np.empty(len(symbols), np.int64)
        is_long = sizes > _MAX_VECTORIZED_SYMBOLS
        self._settle_together(symbols, starts[~is_long], ends[~is_long], last_tokens)
        for start, end in zip(starts[is_long], ends[is_long]):
            last_tokens[start:end] = self._settle_alone(symbols[start:end])

        is_token_end = np.zeros(len(symbols), bool)
        positions = ends - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[last_tokens[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        token_ends = np.flatnonzero(is_token_end)
        offsets = np.searchsorted(token_ends, np.append(0, ends)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self._ids[last_tokens[token_ends]])
