"""Find and collapse periodic runs: spans that repeat the same word sequence, as is typical of degenerate text.

A run is maximal: no adjacent word extends it with its smallest period. All runs are derived from the squares reported
by ``SquareAutomaton``. A prefilter skips only words that provably belong to no run. No shuffle is required.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from garimpo.llm.square_automaton import SquareAutomaton
from garimpo.llm.texts import (
    SMALL_BLOCK_BYTES,
    Words,
    select_id_and_text,
    iter_text_blocks,
)

_RUNS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
)
_RESULT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
# Any odd multiplier works for a polynomial hash modulo 2^64.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Run(NamedTuple):
    """A periodic run. All fields are measured in words, and ``start`` is zero-based."""

    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunThresholds:
    """A run qualifies if it spans at least ``least_words`` words and at least ``least_repeats`` periods."""

    least_words: int = 24
    least_repeats: int = 3

    def __post_init__(self):
        if self.least_repeats < 2:
            raise ValueError("A run holds its period at least twice.")

    @property
    def least_overlap(self) -> int:
        """The minimum overlap, in words, between a qualifying run and itself shifted by one period."""
        return max(1, self.least_words - self.least_words // self.least_repeats)


def find_runs(
    words: Iterable[Hashable], thresholds: RunThresholds, offset: int = 0
) -> list[Run]:
    """Return the runs in ``words``, sorted by start and period, with positions counted from ``offset``.

    A square with the same start and period as an earlier one extends that run by one word.
    """
    automaton, lengths = SquareAutomaton(), {}
    for end, word in enumerate(words, offset + 1):
        for period, length in automaton.append(word):
            if (
                length >= thresholds.least_words
                and length >= thresholds.least_repeats * period
            ):
                lengths[end - length, period] = length
    return [
        Run(start, length, period)
        for (start, period), length in sorted(lengths.items())
    ]


def _find_candidate_spans(
    texts: pa.Array, thresholds: RunThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(text index, start word, end word)`` spans such that every run is fully contained in one of them.

    Each word of a run lies in a window of ``least_overlap`` words that recurs one period away, so a word not covered
    by a repeated window of its text cannot be in a run. Hash collisions can only widen the spans.
    """
    words = Words.of(texts)
    window_size = thresholds.least_overlap
    hashes = words.hashes()
    text_indices = words.owners()
    window_hashes = text_indices[: max(0, len(hashes) - window_size + 1)].astype(
        np.uint64
    )
    for offset in range(window_size):
        window_hashes *= _HASH_BASE
        window_hashes += hashes[offset : offset + len(window_hashes)]
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated = np.unique(order[np.concatenate([duplicates, duplicates + 1])])
    if not len(repeated):
        return
    breaks = np.flatnonzero(
        (np.diff(repeated) > window_size) | (np.diff(text_indices[repeated]) > 0)
    )
    for first, last in zip(
        repeated[np.append(0, breaks + 1)].tolist(),
        repeated[np.append(breaks, -1)].tolist(),
    ):
        if last + window_size - first >= thresholds.least_words:
            text_start = int(words.firsts[text_indices[first]])
            yield text_indices[
                first
            ], first - text_start, last + window_size - text_start


def _collapse_runs(words: list[bytes], runs: Sequence[Run]) -> bytes:
    retained_words, cursor = [], 0
    for drop_start, drop_end in sorted(
        (run.start + run.period, run.start + run.length) for run in runs
    ):
        retained_words += words[cursor:drop_start]
        cursor = max(cursor, drop_end)
    return b" ".join(retained_words + words[cursor:])


def _process_block(block: pa.RecordBatch, thresholds: RunThresholds) -> pa.RecordBatch:
    texts = block["text"]
    words = [text.split() for text in texts.cast(pa.large_binary()).to_pylist()]
    runs = [[] for _ in words]
    for text_index, start, end in _find_candidate_spans(texts, thresholds):
        runs[text_index] += find_runs(words[text_index][start:end], thresholds, start)
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_words": pa.array(map(len, words), pa.int64()),
            "runs": pa.array(runs, _RUNS_TYPE),
            "collapsed": pa.array(map(_collapse_runs, words, runs), texts.type),
        }
    )


def find_periodic_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``runs`` (sorted by start and period) and ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. The collapsed text drops every word that falls after the
    first period of any run and joins the rest with single spaces. Runs may overlap or be nested.

    Each input row produces one output row regardless of its id, so duplicates are preserved and empty input gives
    empty output. Null or blank text has no words and no runs. Long texts are not truncated. Other columns are ignored.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _process_block(block, thresholds)
            for block in iter_text_blocks(batches, block_bytes=SMALL_BLOCK_BYTES)
        )

    return select_id_and_text(docs).mapInArrow(process_partition, _RESULT_SCHEMA)


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)
