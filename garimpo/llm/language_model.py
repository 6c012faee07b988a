"""Fit a smoothed n-gram model to a corpus and score texts with it.

Every n-gram in the corpus is counted, with no pruning or sampling. Each text block is pre-aggregated map-side and
shuffled as one compressed payload per shard, so a frequent word costs one entry per block. Words are sharded by hash,
and n-grams by their first two words, which spreads out frequent words and keeps each longer context in one shard. The
task that receives a shard writes it to the shared folder as an Elias-Fano trie. Only file names go back to the driver.

Counting looks up the distinct words of each text block, and scoring also looks up its n-grams. A model with few shards
in a mounted folder is memory-mapped by every task, much like a broadcast. Otherwise, lookup requests are shuffled to
the model's shards, so the number of files opened depends only on the number of shards, not on the number of blocks.

Lookup requests and responses are several times the size of the text. A large corpus is therefore processed in a few
sequential *waves*, and the disk space used by each wave is freed before the next one starts.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from garimpo.llm.elias_fano import PackedInts
from garimpo.llm.model_files import is_mappable, map_sections, write_sections
from garimpo.llm.ngram_trie import (
    Smoothing,
    allocate_codes,
    dequantise,
    encode_trie,
    lookup_codes,
    gather_ngram_codes,
    build_prefix_levels,
    quantise,
    read_trie,
    sum_ngram_counts,
)
from garimpo.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShardLookup,
    query_shards,
    iter_equal_runs,
    iter_row_dicts,
    pack,
    encode_payloads,
    decode_payload,
    unpacked,
)
from garimpo.llm.texts import (
    Words,
    select_id_and_text,
    estimate_num_partitions,
    iter_text_blocks,
)
from garimpo.plans.scratch import (
    freeing_shuffles,
    materialize,
    passing_folder,
    new_scratch_path,
)

ORDER = 3
SHARD_TOKENS = 2_000_000
# Models with up to this many tries (about 2 GB) are memory-mapped by every task.
MAX_MAPPED_SHARDS = 256
# Target text size per wave. Each wave reopens the model files, so the wave count is capped and waves grow beyond that.
WAVE_BYTES = 128 * 2**20
MOST_WAVES = 8
# Pseudocount added to every token count in the baseline unigram score.
ADDITIVE_SMOOTHING = 0.1

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        **dict.fromkeys(["words", "tokens", "firsts"], pa.binary()),
    }
)
_TEXT_BYTES_PER_SHARD_TOKEN = 32
# A shard is skewed above this multiple of the mean entry count, and is pre-aggregated in up to this many salt buckets.
_CROWDED, _MERGE_PARTS = 2, 64
# Skewed shards are detected from a sample of about this many tokens per shard.
_SAMPLED_TOKENS = 2000
# Words are identified by 63 bits of their hash, and the end-of-text token by zero.
_END_TOKEN_HASH = 0
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _merge_count_batches(
    batches: Iterable[pa.RecordBatch], max_buffered: int
) -> np.ndarray:
    """Concatenate the columns of all payloads, counts last, aggregating by key whenever the buffer exceeds its limit."""
    buffer, num_entries = [], 0
    for columns in unpacked(batches):
        buffer.append(columns)
        num_entries += columns.shape[1]
        if num_entries > max_buffered:
            *keys, counts = np.hstack(buffer)
            buffer = [np.stack(sum_ngram_counts(keys, counts))]
            num_entries = buffer[0].shape[1]
            max_buffered = max(max_buffered, 2 * num_entries)
    return np.hstack(buffer)


def _tokenize_block(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct token hashes, each token's index into them, and each text's start offset."""
    words = Words.of(texts)
    stream = np.insert(
        (words.hashes() >> 1).view(np.int64), words.firsts[1:], _END_TOKEN_HASH
    )
    tokens, hashes = pd.factorize(stream, sort=True, size_hint=len(stream) // 8)
    return hashes, tokens, words.firsts[:-1] + np.arange(len(texts))


def _assign_word_shards(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    return (hashes >> 32) * shard_count >> 31


def _encode_ngrams(
    ids: np.ndarray, order: int, shard_count: int, id_bits: int
) -> list[np.ndarray]:
    """Build one n-gram per token, with that token second. The shard is packed into the bits above the first word's id.

    The end token also marks the start of a text, and pads n-grams that run past its end.
    """
    end_id, columns = ids[-1], [np.roll(ids, 1), ids]
    while len(columns) < order:
        columns.append(
            np.where(columns[-1] == end_id, end_id, np.roll(ids, 1 - len(columns)))
        )
    bigram_hashes = (
        columns[0].view(np.uint64) * _HASH_MULTIPLIERS[0] + ids.view(np.uint64)
    ) * _HASH_MULTIPLIERS[1]
    columns[0] |= ((bigram_hashes >> 32) * shard_count >> 32).view(np.int64) << id_bits
    return columns


@dataclass(frozen=True)
class Vocabulary:
    """Shard files of sorted token hashes and their counts. A token's id is its global index across the files."""

    files: Sequence[str | None]
    first_ids: np.ndarray
    tokens: int
    backoff_files: Sequence[str | None] = ()

    @property
    def size(self) -> int:
        """The number of distinct tokens, which is also the id of out-of-vocabulary tokens."""
        return int(self.first_ids[-1])

    @property
    def is_mappable(self) -> bool:
        return all(map(is_mappable, filter(None, self.files)))

    def _ids_in(
        self, shard: int, shard_hashes: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        positions = np.searchsorted(shard_hashes.view(np.int64), hashes)
        is_known = shard_hashes.view(np.int64).take(positions, mode="clip") == hashes
        return np.where(is_known, self.first_ids[shard] + positions, self.size)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the token id of each hash. The hashes must be sorted."""
        ids = np.full(len(hashes), self.size)
        for shard, run in iter_equal_runs(_assign_word_shards(hashes, len(self.files))):
            if self.files[shard]:
                ids[run] = self._ids_in(
                    shard, map_sections(self.files[shard])[0], hashes[run]
                )
        return ids

    def shards(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, side="right") - 1

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Look up the count of each id. The ids must be sorted and in the vocabulary."""
        counts = np.empty(len(ids), np.int64)
        for shard, run in iter_equal_runs(self.shards(ids)):
            counts[run] = PackedInts(map_sections(self.files[shard])[1])[
                ids[run] - self.first_ids[shard]
            ]
        return counts

    def open_shard(self, shard: int) -> ShardLookup:
        """Return a lookup from a shard's hashes to their ids, counts and, once fitted, quantised backoff weights."""
        paths = [files[shard] for files in (self.files, self.backoff_files) if files]
        if not self.files[shard]:
            return lambda queries: np.repeat(
                [[self.size], *[[0]] * len(paths)], queries.shape[1], axis=1
            )
        shard_hashes, *value_sections = (
            section for path in paths for section in map_sections(path)
        )

        def lookup(queries: np.ndarray) -> list[np.ndarray]:
            ids = self._ids_in(shard, shard_hashes, queries[0])
            is_known = ids < self.size
            positions = (ids - self.first_ids[shard]) * is_known
            return [
                ids,
                *(
                    PackedInts(section)[positions] * is_known
                    for section in value_sections
                ),
            ]

        return lookup


@dataclass(frozen=True)
class StoredModel:
    """A lightweight handle that tasks use to read a fitted model. It holds only file paths and metadata."""

    vocabulary: Vocabulary
    trie_files: Sequence[str | None]
    order: int
    smoothing: Smoothing

    def sharded_ngrams(self, ids: np.ndarray) -> list[np.ndarray]:
        return _encode_ngrams(
            ids, self.order, len(self.trie_files), self.vocabulary.size.bit_length()
        )

    def score_in_place(self, block: pa.RecordBatch) -> pa.RecordBatch:
        hashes, tokens, doc_starts = _tokenize_block(block["text"])
        by_shard = iter_equal_runs(
            _assign_word_shards(hashes, len(self.vocabulary.files))
        )
        words = np.hstack(
            [
                self.vocabulary.open_shard(shard)(hashes[None, run])
                for shard, run in by_shard
            ]
        )

        levels = build_prefix_levels(self.sharded_ngrams(words[0][tokens]))
        id_bits = self.vocabulary.size.bit_length()
        codes = allocate_codes(levels)
        for shard, run in iter_equal_runs(levels[0].words >> id_bits):
            if self.trie_files[shard]:
                trie = read_trie(map_sections(self.trie_files[shard]))
                lookup_codes(
                    trie, levels[0].words[run] - (shard << id_bits), levels, run, codes
                )
        return self.scores(
            block["doc_id"],
            doc_starts,
            tokens,
            words,
            gather_ngram_codes(levels, codes),
        )

    def open_trie(self, shard: int) -> ShardLookup:
        trie = self.trie_files[shard] and read_trie(
            map_sections(self.trie_files[shard])
        )

        def lookup(ngrams: np.ndarray) -> list[np.ndarray]:
            levels = build_prefix_levels(ngrams)
            codes = allocate_codes(levels)
            if trie:
                lookup_codes(
                    trie, levels[0].words, levels, slice(0, len(levels[0].words)), codes
                )
            return gather_ngram_codes(levels, codes)

        return lookup

    def scores(
        self,
        doc_ids: pa.Array,
        doc_starts: np.ndarray,
        tokens: np.ndarray,
        words: np.ndarray,
        codes: Sequence[np.ndarray],
    ) -> pa.RecordBatch:
        """Compute document scores from the lookup results for each word and for the n-gram with each token second."""
        (ids, counts, backoff_codes), vocab_size, total = (
            words,
            self.vocabulary.size,
            self.vocabulary.tokens,
        )
        word_backoffs = dequantise(backoff_codes)
        is_known = ids < vocab_size
        unigrams = self.smoothing.share(counts, total) + self.smoothing.backoff(
            vocab_size, total
        ) / (vocab_size + 1)
        base_log_probs = np.log10(
            (counts + ADDITIVE_SMOOTHING)
            / (total + ADDITIVE_SMOOTHING * (vocab_size + 1))
        )

        lengths = np.diff(doc_starts, append=len(tokens))
        positions = np.arange(len(tokens)) - np.repeat(doc_starts, lengths)
        probabilities = unigrams[tokens]
        context_backoffs = word_backoffs[np.roll(tokens, 1)]
        for lag, (prob_codes, backoff_codes) in enumerate(zip(codes[::2], codes[1::2])):
            discounted_probs = dequantise(prob_codes - 1) * (prob_codes > 0)
            backoffs = dequantise(backoff_codes)
            interpolated = (
                np.roll(discounted_probs, lag)
                + np.roll(context_backoffs, lag) * probabilities
            )
            probabilities = np.where(positions >= lag, interpolated, probabilities)
            context_backoffs = backoffs
        per_token = {
            "n_known": is_known[tokens] * 1,
            "base_score": base_log_probs[tokens],
            "score": np.log10(probabilities),
        }
        per_doc = {
            name: np.add.reduceat(values, doc_starts)
            for name, values in per_token.items()
        }
        return pa.record_batch({"doc_id": doc_ids, "n_tokens": lengths, **per_doc})


@contextmanager
def _iter_block_waves(docs: DataFrame) -> Iterator[list[DataFrame]]:
    """Yield one DataFrame of tokenized blocks per wave, backed by temporary files until the context exits.

    Each block holds its tokens and the hashes of its distinct ``words``.
    """
    spark = docs.sparkSession
    num_waves = min(MOST_WAVES, estimate_num_partitions(docs, WAVE_BYTES))

    def tokenize(block: pa.RecordBatch) -> pa.RecordBatch:
        packed = dict(
            zip(
                ["words", "tokens", "firsts"], map(pack, _tokenize_block(block["text"]))
            )
        )
        return pa.RecordBatch.from_pylist(
            [{"doc_ids": block["doc_id"].to_pylist(), **packed}], _BLOCK_SCHEMA
        )

    blocks = docs.mapInArrow(
        lambda batches: map(tokenize, iter_text_blocks(batches)),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    with_id = blocks.withColumn("block", F.monotonically_increasing_id())
    with_wave = with_id.withColumn(
        "wave", F.pmod(F.col("block") + F.spark_partition_id(), num_waves)
    )
    with passing_folder(spark) as folder:
        with_wave.write.partitionBy("wave").parquet(folder)
        stored = spark.read.schema(with_wave.schema).parquet(folder)
        yield [
            stored.where(F.col("wave") == wave).drop("wave")
            for wave in range(num_waves)
        ]


def _resolve_block_vocabulary(
    blocks: DataFrame, vocabulary: Vocabulary, path: str
) -> DataFrame:
    """Replace each block's distinct ``words`` with their vocabulary lookup results, and materialize the blocks."""

    def build_word_queries(block: dict) -> list[np.ndarray]:
        (hashes,) = decode_payload(block["words"])
        return [_assign_word_shards(hashes, len(vocabulary.files)), hashes]

    def with_words(block: dict, words: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{**block, "words": pack(*words)}], _BLOCK_SCHEMA
        )

    schema_ddl = from_arrow_schema(_BLOCK_SCHEMA).toDDL()
    return materialize(
        query_shards(
            blocks, build_word_queries, vocabulary.open_shard, with_words, schema_ddl
        ),
        path,
    )


def _score_by_shard_lookup(model: StoredModel, docs: DataFrame) -> DataFrame:
    """Score one wave at a time, looking up each block's words in the vocabulary and then its n-grams in the tries."""
    spark = docs.sparkSession
    id_bits = model.vocabulary.size.bit_length()

    def build_ngram_queries(block: dict) -> list[np.ndarray]:
        first, *rest, _ = sum_ngram_counts(
            model.sharded_ngrams(
                decode_payload(block["words"])[0][decode_payload(block["tokens"])[0]]
            )
        )
        return [first >> id_bits, first & ((1 << id_bits) - 1), *rest]

    def score_block(block: dict, codes: np.ndarray) -> pa.RecordBatch:
        words, (tokens,), (doc_starts,) = (
            decode_payload(block[name]) for name in ("words", "tokens", "firsts")
        )
        query_idx = build_prefix_levels(model.sharded_ngrams(words[0][tokens]))[
            -1
        ].node_of_ngram
        return model.scores(
            pa.array(block["doc_ids"], pa.int64()),
            doc_starts,
            tokens,
            words,
            codes[:, query_idx],
        )

    def score_wave(blocks: DataFrame) -> DataFrame:
        with passing_folder(spark) as folder:
            resolved = _resolve_block_vocabulary(blocks, model.vocabulary, folder)
            return materialize(
                query_shards(
                    resolved,
                    build_ngram_queries,
                    model.open_trie,
                    score_block,
                    _SCORE_SCHEMA,
                )
            )

    with freeing_shuffles(spark), _iter_block_waves(docs) as waves:
        return reduce(DataFrame.union, map(score_wave, waves))


class NgramModel(StoredModel):
    """A fitted n-gram language model."""

    def score(
        self, docs: DataFrame, most_mapped_shards: int = MAX_MAPPED_SHARDS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the full text for each document.

        ``score`` comes from the n-gram model, and ``base_score`` from a unigram baseline with ``ADDITIVE_SMOOTHING``.
        Both map all unknown words to one extra token. A null or empty text consists of only the end token. Duplicate
        rows and rows with null ids each get an output row, and identical texts get identical scores. Other columns are
        ignored, and empty input yields an empty result.

        Args:
            most_mapped_shards: Maximum shard count at which every task memory-maps the model. Does not affect scores.
        """
        model = StoredModel(
            self.vocabulary, self.trie_files, self.order, self.smoothing
        )
        if len(self.trie_files) > most_mapped_shards or not self.vocabulary.is_mappable:
            return _score_by_shard_lookup(model, select_id_and_text(docs))
        return select_id_and_text(docs).mapInArrow(
            lambda batches: map(model.score_in_place, iter_text_blocks(batches)),
            _SCORE_SCHEMA,
        )


def _write_shards(
    payloads: DataFrame, shard_count: int, max_buffered: int, build_sections
) -> tuple[list, np.ndarray, int]:
    """Group the payloads by shard, and write the sections built from each group to one file.

    Returns:
        Each shard's file path (None if empty), the length of each shard's first section, and the sum of all counts.
    """
    folder = new_scratch_path(payloads.sparkSession, "model")

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        *keys, counts = _merge_count_batches(batches, max_buffered)
        sections = list(build_sections(keys, counts))
        row = {
            "shard": key[0].as_py(),
            "path": write_sections(folder, sections),
            "size": len(sections[0]),
        }
        yield pa.RecordBatch.from_pylist([{**row, "total": int(counts.sum())}])

    files = [None] * shard_count
    sizes = np.zeros(shard_count, np.int64)
    total = 0
    by_shard = payloads.repartitionById(shard_count, "shard").groupBy("shard")
    for row in by_shard.applyInArrow(
        write_shard, "shard long, path string, size long, total long"
    ).collect():
        files[row.shard], sizes[row.shard], total = (
            row.path,
            row.size,
            total + row.total,
        )
    return files, sizes, total


def _build_vocabulary(texts: DataFrame, shard_tokens: int) -> Vocabulary:
    shard_count = estimate_num_partitions(
        texts, shard_tokens * _TEXT_BYTES_PER_SHARD_TOKEN
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, tokens, _ = _tokenize_block(block["text"])
            yield encode_payloads(
                _assign_word_shards(hashes, shard_count), hashes, np.bincount(tokens)
            )

    def build_sections(keys: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
        hashes, totals = sum_ngram_counts(keys, counts)
        return [hashes, PackedInts.encode(totals)]

    files, sizes, tokens = _write_shards(
        texts.mapInArrow(count_words, PAYLOAD_SCHEMA),
        shard_count,
        shard_tokens,
        build_sections,
    )
    return Vocabulary(files, np.concatenate([[0], np.cumsum(sizes)]), tokens)


def _find_skewed_shards(sampled_payloads: DataFrame, shard_count: int) -> list[int]:
    """Return the shards with far more entries than the mean. This only controls salting and never affects counts."""
    entries = (
        dict(sampled_payloads.groupBy("shard").sum("entries").collect())
        if shard_count > _CROWDED
        else {}
    )
    mean_entries = sum(entries.values()) / shard_count
    return [shard for shard in entries if entries[shard] > _CROWDED * mean_entries]


def _preaggregate_skewed_shards(payloads: DataFrame, shard_tokens: int) -> DataFrame:
    """Salt and pre-aggregate the payloads of shards skewed by a very frequent bigram, before the per-shard tasks run."""

    def merge(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        *keys, counts = _merge_count_batches(batches, shard_tokens)
        merged = sum_ngram_counts(keys, counts)
        yield encode_payloads(np.full(len(merged[0]), key[0].as_py()), *merged)

    salted = payloads.withColumn("part", F.pmod(F.hash("parcel"), _MERGE_PARTS))
    return salted.groupBy("shard", "part").applyInArrow(merge, PAYLOAD_SCHEMA)


def _build_tries(
    docs: DataFrame,
    vocabulary: Vocabulary,
    order: int,
    smoothing: Smoothing,
    shard_tokens: int,
    max_mapped_shards: int,
) -> list:
    """Count the n-grams, write one trie per shard, and return the file paths.

    A trie needs the count of each first word. If the vocabulary is not memory-mapped, that count is shuffled along with
    the n-grams. Here each wave covers a range of shards and scans all blocks. Skewed shards run in a separate wave.
    """
    shard_count = max(1, math.ceil(vocabulary.tokens / shard_tokens))
    id_bits = vocabulary.size.bit_length()
    is_mapped = len(vocabulary.files) <= max_mapped_shards and vocabulary.is_mappable

    def build_payloads(
        columns: list[np.ndarray], shards: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield payloads for the given sorted shards, each keyed by its shard's index in ``shards``."""
        if len(shards) < shard_count:
            selected = np.flatnonzero(
                np.isin(np.arange(shard_count), shards)[columns[0] >> id_bits]
            )
            columns = [column[selected] for column in columns]
        if len(columns[0]):
            first, *rest = sum_ngram_counts(columns)
            yield encode_payloads(
                np.searchsorted(shards, first >> id_bits),
                first & ((1 << id_bits) - 1),
                *rest,
            )

    def count_from_texts(
        batches: Iterator[pa.RecordBatch], shards: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, tokens, _ = _tokenize_block(block["text"])
            yield from build_payloads(
                _encode_ngrams(
                    vocabulary.ids(hashes)[tokens], order, shard_count, id_bits
                ),
                shards,
            )

    def count_from_resolved(
        batches: Iterator[pa.RecordBatch], shards: np.ndarray, fraction: float = 1.0
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_row_dicts(batches):
            ids, counts = decode_payload(block["words"]).take(
                decode_payload(block["tokens"])[0], axis=1
            )
            columns = [
                *_encode_ngrams(ids, order, shard_count, id_bits),
                np.roll(counts, 1),
            ]
            sampled = (
                np.random.default_rng(block["block"]).random(len(ids)) < fraction
                if fraction < 1
                else slice(None)
            )
            yield from build_payloads([column[sampled] for column in columns], shards)

    def build_sections(
        keys: list[np.ndarray], counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        levels = build_prefix_levels(keys[:order])
        if is_mapped:
            return encode_trie(
                levels, counts, vocabulary.counts(levels[0].words), smoothing
            )
        return encode_trie(
            levels,
            counts,
            keys[order][np.unique(keys[0], return_index=True)[1]],
            smoothing,
        )

    fraction = min(1.0, _SAMPLED_TOKENS / shard_tokens)
    all_shards = np.arange(shard_count)
    files = {}
    with passing_folder(docs.sparkSession) as folder:
        if is_mapped:
            blocks, count_fn, num_waves = docs.select("text"), count_from_texts, 1
            sample = blocks.sample(fraction, seed=0).mapInArrow(
                partial(count_fn, shards=all_shards), PAYLOAD_SCHEMA
            )
        else:
            with _iter_block_waves(docs) as waves:
                resolved = [
                    _resolve_block_vocabulary(wave_df, vocabulary, f"{folder}/{wave}")
                    for wave, wave_df in enumerate(waves)
                ]
            # Counting n-grams produces no lookup responses, so each wave can hold twice as many.
            blocks, count_fn, num_waves = (
                reduce(DataFrame.union, resolved),
                count_from_resolved,
                math.ceil(len(resolved) / 2),
            )
            sample = blocks.mapInArrow(
                partial(count_fn, shards=all_shards, fraction=fraction), PAYLOAD_SCHEMA
            )
        is_skewed = np.isin(all_shards, _find_skewed_shards(sample, shard_count))
        for shards in filter(
            len,
            [all_shards[is_skewed], *np.array_split(all_shards[~is_skewed], num_waves)],
        ):
            payloads = blocks.mapInArrow(
                partial(count_fn, shards=shards), PAYLOAD_SCHEMA
            )
            if is_skewed[shards[0]]:
                payloads = _preaggregate_skewed_shards(payloads, shard_tokens)
            files.update(
                zip(
                    shards,
                    _write_shards(
                        payloads, len(shards), _CROWDED * shard_tokens, build_sections
                    )[0],
                )
            )
    return [files[shard] for shard in all_shards]


def _count_first_word_successors(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Count the distinct successors of each first word in each trie, keyed by that word's vocabulary shard."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        root, bigram_level, *_ = read_trie(map_sections(path))
        nodes = np.arange(len(root.words) + 1)
        ids = root.words[nodes[:-1]]
        yield encode_payloads(
            vocabulary.shards(ids), ids, np.diff(bigram_level.pointers[nodes])
        )


def fit_language_model(
    docs: DataFrame,
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    shard_tokens: int = SHARD_TOKENS,
    most_mapped_shards: int = MAX_MAPPED_SHARDS,
) -> NgramModel:
    """Count all n-grams in the full texts and write the model to the shared folder.

    Each text is tokenized into words, with A-Z lowercased, followed by one end token. A null or empty text has only the
    end token. Duplicate rows are counted each time, and ids and other columns are ignored. If the corpus is empty, every
    token is unknown and has probability 1.

    Args:
        order: Maximum n-gram length, at least 2.
        shard_tokens: Approximate number of tokens per shard; one task writes each shard's file. Does not affect scores.
        most_mapped_shards: Maximum shard count at which every task memory-maps the vocabulary. Does not affect scores.
    """
    if order < 2 or not 0 <= smoothing.discount < 1 or smoothing.prior <= 0:
        raise ValueError(
            "The order must be at least 2, the discount from 0 to below 1, and the prior positive."
        )
    docs = select_id_and_text(docs)
    with freeing_shuffles(docs.sparkSession):
        vocabulary = _build_vocabulary(docs.select("text"), shard_tokens)
        trie_files = _build_tries(
            docs, vocabulary, order, smoothing, shard_tokens, most_mapped_shards
        )

    def build_sections(keys: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
        # Every token has at least one successor, so all of the shard's ids are present.
        ids, successors = sum_ngram_counts(keys, counts)
        return [quantise(smoothing.backoff(successors, vocabulary.counts(ids)))]

    trie_paths = docs.sparkSession.createDataFrame(
        [(path,) for path in trie_files if path], "path string"
    )
    payloads = trie_paths.mapInArrow(
        partial(_count_first_word_successors, vocabulary=vocabulary), PAYLOAD_SCHEMA
    )
    backoff_files = _write_shards(
        payloads, len(vocabulary.files), shard_tokens, build_sections
    )[0]
    return NgramModel(
        replace(vocabulary, backoff_files=backoff_files), trie_files, order, smoothing
    )
