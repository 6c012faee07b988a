"""Deduplicate passages using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends at every word whose hash is the minimum of a sliding
window of ``window_words`` words. Boundaries depend only on local content, so an insertion moves only nearby boundaries,
and no chunk is longer than the window.

Chunks are short so that they match passage edges closely, but short phrases recur by chance. Each chunk's digest
therefore also covers the following chunks, up to a length at which a match implies copying. The first occurrence of
each digest is kept and all later ones are removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from garimpo.llm.texts import (
    SMALL_BLOCK_BYTES,
    Words,
    hash_ranges,
    select_id_and_text,
    is_run_start,
    iter_text_blocks,
    text_version_key,
    sanitize_text,
    wrap_with_document_key,
)
from garimpo.plans.scratch import materialize_with_metrics

PASSAGE_WORDS = 50
WINDOW_WORDS = 8
# The fraction of documents sampled to detect frequent digests, and the maximum number of digests to broadcast.
SAMPLED_SHARE = 0.01
MAX_FREQUENT_DIGESTS = 100_000

# The hash has 16 bits, so it depends only on the last 16 bytes, which hold at most 8 words with their spaces.
_GEAR_BYTES = 16
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_SPAN_SCHEMA = "doc_id long, version int, start int, end int, digest long"


def gear_hashes(words: Words) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` after each word and its trailing space, resetting to 0 for each text."""
    hashes = np.concatenate([np.zeros(1, np.uint16), GEAR_TABLE[words.joined]])
    # Each pass doubles the number of bytes covered by the hash at each position.
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    word_ends = words.offsets[1:]
    text_starts = words.offsets[words.firsts][words.owners()]
    carryover = hashes[text_starts].astype(np.int64) << np.minimum(
        word_ends - text_starts, _GEAR_BYTES
    )
    return hashes[word_ends] - carryover.astype(np.uint16)


def find_chunk_boundaries(words: Words, window_words: int) -> np.ndarray:
    """Return the index of each chunk's first word, followed by the total word count."""
    text_indices = words.owners()
    num_words = words.firsts[-1]
    num_windows = max(0, num_words - window_words + 1)
    indexed_hashes = gear_hashes(words).astype(np.int64) << 32 | np.arange(num_words)
    window_minima = indexed_hashes[:num_windows].copy()
    for offset in range(1, window_words):
        np.minimum(
            window_minima,
            indexed_hashes[offset : offset + num_windows],
            out=window_minima,
        )
    is_boundary = np.zeros(num_words + 1, bool)
    is_boundary[words.firsts] = True
    is_boundary[
        (
            window_minima[
                text_indices[:num_windows] == text_indices[window_words - 1 :]
            ]
            & 0xFFFFFFFF
        )
        + 1
    ] = True
    return np.flatnonzero(is_boundary)


def _find_chunk_runs(
    words: Words, window_words: int, run_words: int
) -> tuple[np.ndarray, ...]:
    """Return the text index and word range of the shortest chunk runs that have at least ``run_words`` words.

    One run starts at each chunk and one ends at the end of each text, provided that it fits within the text.
    """
    boundaries = find_chunk_boundaries(words, window_words)
    tail_run_indices = (
        np.searchsorted(boundaries, words.firsts[1:] - run_words, side="right") - 1
    )
    starts = np.concatenate(
        [boundaries[:-1], boundaries[np.maximum(tail_run_indices, 0)]]
    )
    ends = np.concatenate(
        [
            boundaries.take(
                np.searchsorted(boundaries, boundaries[:-1] + run_words), mode="clip"
            ),
            words.firsts[1:],
        ]
    )
    packed_ranges = np.sort((starts << 32 | ends)[ends - starts >= run_words])
    starts, ends = np.divmod(packed_ranges[is_run_start(packed_ranges)], 2**32)
    text_indices = np.searchsorted(words.firsts, starts, side="right") - 1
    is_within_text = ends <= words.firsts[text_indices + 1]
    return text_indices[is_within_text], starts[is_within_text], ends[is_within_text]


def _chunk_blocks(
    batches: Iterator[pa.RecordBatch], window_words: int, run_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield byte spans with their digests. A null digest marks a duplicate of an earlier span in the same block."""
    for block in iter_text_blocks(batches, block_bytes=SMALL_BLOCK_BYTES):
        block = block.sort_by([("doc_id", "ascending"), ("version", "ascending")])
        keys = block["doc_id"].fill_null(0), block["doc_id"].is_null(), block["version"]
        block = block.filter(
            np.any(
                [is_run_start(key.to_numpy(zero_copy_only=False)) for key in keys],
                axis=0,
            )
        )
        words = Words.of(block["text"])
        text_indices, run_starts, run_ends = _find_chunk_runs(
            words, window_words, run_words
        )
        digests = hash_ranges(
            words.joined, words.offsets[run_starts], words.offsets[run_ends]
        ).view(np.int64)
        is_duplicate = np.ones(len(digests), bool)
        is_duplicate[np.unique(digests, return_index=True)[1]] = False

        # Include the whitespace character after the last word so that adjacent spans are contiguous.
        byte_ends = (
            words.origins[run_ends - 1]
            + words.offsets[run_ends]
            - words.offsets[run_ends - 1]
        )
        spans = block.select(["doc_id", "version"]).take(text_indices)
        spans = spans.append_column(
            "start", pa.array(words.origins[run_starts], pa.int32())
        )
        spans = spans.append_column("end", pa.array(byte_ends, pa.int32()))
        yield spans.append_column("digest", pa.array(digests, mask=is_duplicate))


def mark_frequent_duplicates(spans: DataFrame, sampled_spans: DataFrame) -> DataFrame:
    """Mark spans that follow a sampled occurrence of a frequent digest as duplicates by setting their digest to null.

    Only one copy of the earliest sampled occurrence and the few spans before it remain to be ranked. This avoids skew
    when many documents share a digest. Sampling affects only performance and never changes which spans are removed.
    """
    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), "doc_id", "version", "start", "end"
    )
    digest_counts = sampled_spans.groupBy("digest").agg(
        F.min(sort_key).alias("sampled"), F.count("digest").alias("times")
    )
    duplicate_digests, metrics = materialize_with_metrics(
        digest_counts.filter("times > 1"), times=F.sum("times")
    )
    frequent_digests = duplicate_digests.filter(
        F.col("times") * MAX_FREQUENT_DIGESTS >= (metrics["times"] or 0)
    ).drop("times")

    first_sampled = F.col("sampled")
    is_rare = F.isnull("sampled")
    other_spans = spans.join(F.broadcast(frequent_digests), "digest", "left").filter(
        is_rare | (sort_key != first_sampled)
    )
    marked_spans = other_spans.withColumn(
        "digest", F.when(is_rare | (sort_key < first_sampled), F.col("digest"))
    )
    return marked_spans.select(spans.columns).union(
        frequent_digests.select("sampled.*", "digest").select(spans.columns)
    )


def _find_duplicate_spans(
    docs: DataFrame, passage_words: int, window_words: int
) -> DataFrame:
    """Return the sorted, possibly overlapping duplicate ``spans`` of each ``document`` that repeats earlier text."""
    # Allow for up to one window without a shared boundary at each end of a passage, plus hash warm-up at its start.
    run_words = passage_words - 2 * window_words - _GEAR_BYTES // 2 + 2
    if run_words < window_words:
        raise ValueError(
            f"Passages of {passage_words} words need a window of fewer than {window_words} words."
        )
    chunk_fn = partial(_chunk_blocks, window_words=window_words, run_words=run_words)
    docs_and_sample = docs, docs.sample(SAMPLED_SHARE, seed=0)
    spans = mark_frequent_duplicates(
        *(
            select_id_and_text(df, text_version_key()).mapInArrow(
                chunk_fn, _SPAN_SCHEMA
            )
            for df in docs_and_sample
        )
    )

    # Known duplicates all have a null digest and can be numerous, so salt them by document to avoid skew.
    salted_spans = spans.withColumn(
        "salt", F.when(F.isnull("digest"), F.hash("doc_id", "version"))
    )
    digest_window = Window.partitionBy("digest", "salt").orderBy(
        F.asc_nulls_last("doc_id"), "version", "start"
    )
    duplicate_spans = salted_spans.withColumn(
        "rank", F.rank().over(digest_window)
    ).filter(F.isnull("digest") | (F.col("rank") > 1))
    spans_by_doc = duplicate_spans.groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return spans_by_doc.select(
        F.struct("doc_id", "version").alias("document"),
        F.sort_array("spans").alias("spans"),
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text. Return the remaining text and merged spans, or null if a row has no spans."""
    offsets = spans.offsets.to_numpy()
    all_starts, all_ends = (
        spans.values.field(name).to_numpy() for name in ("start", "end")
    )
    results = [None] * len(texts)
    for row in np.flatnonzero(np.diff(offsets)):
        text_bytes, row_slice = texts[row].as_py().encode(), slice(
            offsets[row], offsets[row + 1]
        )
        starts, ends = all_starts[row_slice], np.minimum(
            np.maximum.accumulate(all_ends[row_slice]), len(text_bytes)
        )
        has_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        remaining = b"".join(
            text_bytes[start:end]
            for start, end in zip([0, *ends], [*starts, len(text_bytes)])
        )
        results[row] = (
            remaining.decode() if remaining.strip() else "",
            list(zip(starts, ends)),
        )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    )


def _with_deduplicated_text(
    docs: DataFrame, passage_words: int, window_words: int
) -> DataFrame:
    """Return each input ``row`` with a ``cut`` struct of deduplicated text and removed spans, null if it has none."""
    docs_with_spans = wrap_with_document_key(docs).join(
        _find_duplicate_spans(docs, passage_words, window_words), "document", "left"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "struct<text: string, spans: array<struct<start: int, end: int>>>",
    )
    return docs_with_spans.select(
        "row",
        remove_spans_udf(
            F.when(F.isnotnull("spans"), sanitize_text("row.text")), "spans"
        ).alias("cut"),
    )


def deduplicate_passages(
    docs: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, ``text``, ``removed_chars`` and ``removed_spans`` per document.

    Spans are byte offsets into the original UTF-8. Matching ignores ASCII case and whitespace differences between
    words. The occurrence with the smallest id is kept, and within a document the earliest; null ids sort last.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id and text count as one
    document and all get the same result. Other columns are ignored, and empty input gives empty output.

    Args:
        passage_words: Duplicates of this length are always removed, except for a few words at each end. Shorter ones
            may be removed, but never those under ``passage_words - 2 * window_words - 6`` words (28 by default).
        window_words: Maximum chunk length. Smaller values leave less of a passage behind but shuffle more rows.
    """
    text = F.coalesce("cut.text", sanitize_text("row.text"))
    return _with_deduplicated_text(
        select_id_and_text(docs), passage_words, window_words
    ).select(
        "row.doc_id",
        text.alias("text"),
        (F.length("row.text") - F.length(text)).cast("long").alias("removed_chars"),
        F.coalesce("cut.spans", F.array()).alias("removed_spans"),
    )


def drop_repeated_passages(
    docs: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Deduplicate ``text`` like ``deduplicate_passages``, keeping all columns and dropping rows that become empty.

    Texts that were already null or empty are unchanged, and long texts are not truncated. Rows with the same id and
    text get the same result and are not collapsed. Other columns may have any name, and empty input gives empty output.
    """
    deduplicated_df = _with_deduplicated_text(docs, passage_words, window_words).filter(
        ~F.col("cut.text").eqNullSafe("")
    )
    return deduplicated_df.select(
        F.col("row").withField("text", F.coalesce("cut.text", "row.text")).alias("row")
    ).select("row.*")
