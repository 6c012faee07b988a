"""Test chunking against a byte-by-byte reference hash, and deduplication of injected duplicate passages."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from garimpo.llm import chunk_dedup, queries
from garimpo.llm.chunk_dedup import (
    find_chunk_boundaries,
    drop_repeated_passages,
    gear_hashes,
    deduplicate_passages,
)
from garimpo.llm.texts import Words
from tests.llm.brute_force import split_words
from tests.llm.corpora import prose
from tests.support import assert_same_rows, collect_rows, table

DOCS_SCHEMA = "doc_id long, text string"


def shingles(text: str, size: int) -> list[bytes]:
    words = split_words(text)
    return [
        b" ".join(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def test_rolling_hash_resets_for_each_text(odd_rows):
    texts = [text or "" for _, text in odd_rows]
    expected = []
    for text in texts:
        rolling_hash = 0
        for word in split_words(text):
            for byte in word + b" ":
                rolling_hash = (
                    2 * rolling_hash + int(chunk_dedup.GEAR_TABLE[byte])
                ) % 2**16
            expected.append(rolling_hash)
    assert gear_hashes(Words.of(pa.array(texts))).tolist() == expected


def test_insertion_shifts_only_nearby_chunk_boundaries():
    words = prose(0, 1000).split()
    texts = (
        " ".join(version)
        for version in (words, [*words[:500], "inserted", *words[500:]])
    )
    before, after = (
        find_chunk_boundaries(Words.of(pa.array([text])), 8) for text in texts
    )
    assert (
        all(0 < end - start <= 8 for start, end in pairwise(before))
        and len(set(np.diff(before))) > 4
    )
    assert all(
        abs(boundary - 500) <= 16
        for boundary in set(before)
        ^ {boundary - (boundary > 500) for boundary in after}
    )


@pytest.mark.parametrize("tasks", [1, 12])
def test_keeps_only_first_occurrence_of_duplicate_passages(spark, tasks):
    rng = random.Random(0)
    passages = [prose(seed, 50 + seed % 3) for seed in range(1000, 1040)] + [
        " ".join(rng.choices("abcdefgh", k=50))
    ]
    quotation, rows = prose(2000, 26), []
    for doc_id in range(4 * len(passages)):
        passage = passages[doc_id % len(passages)].replace(
            " ", rng.choice([" ", "\n", "  "])
        )
        fillers = (
            prose(3000 + 2 * doc_id + side, rng.randrange(60)) for side in (0, 1)
        )
        rows.append(
            (
                doc_id,
                f"{next(fillers)} <{doc_id} {passage} {doc_id}> {quotation} #{doc_id} {next(fillers)}",
            )
        )

    for row in deduplicate_passages(
        table(spark, DOCS_SCHEMA, rows).repartition(tasks)
    ).collect():
        original = rows[row.doc_id][1]
        if row.doc_id < len(passages):
            assert (row.text, row.removed_chars, row.removed_spans) == (original, 0, [])
        else:
            ((start, end),), content = row.removed_spans, original.encode()
            assert (
                content.index(b"<") < start < end <= content.index(b">")
                and len(content[start:end].split()) >= 28
            )
            assert row.text == (content[:start] + content[end:]).decode()
            assert row.removed_chars == len(original) - len(row.text)


def test_frequent_digest_is_nulled_for_most_occurrences(spark):
    schema = "doc_id long, version int, start int, end int, digest long"
    frequent = [(doc_id, 0, 0, 9, 77) for doc_id in [*range(1000), None, *[3] * 500]]
    rare = [(doc_id, 0, 9, 18, 88) for doc_id in (3, 999)]
    sample_df = table(
        spark, schema, [frequent[3], frequent[700], frequent[1000], rare[0]]
    )

    marked_df = chunk_dedup.mark_frequent_duplicates(
        table(spark, schema, frequent + rare), sample_df
    )
    duplicates = [(*span[:-1], None) for span in frequent[4:1001]]
    assert_same_rows(marked_df, frequent[:4] + duplicates + rare)


@pytest.mark.parametrize("share", [0.0, 0.2, 1.0])
def test_frequent_passage_is_kept_in_first_document_for_any_sample_fraction(
    spark, monkeypatch, share
):
    monkeypatch.setattr(chunk_dedup, "SAMPLED_SHARE", share)
    passage = prose(0, 80)
    ids = [*range(5, 200), None, *[5, 9] * 5]
    result_df = deduplicate_passages(
        table(spark, DOCS_SCHEMA, [(doc_id, passage) for doc_id in ids]).repartition(8)
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, passage * (doc_id == 5)) for doc_id in ids],
    )


def test_handles_edge_case_documents(odd_docs, odd_rows):
    # In a long run of one word, the first few occurrences are kept until the rolling hash stabilises.
    changed_texts = {9: "again " * 3, 12: ""}
    expected = [(doc_id, changed_texts.get(doc_id, text)) for doc_id, text in odd_rows]
    result_df = deduplicate_passages(odd_docs).select("doc_id", "text")
    assert_same_rows(result_df, [(doc_id, text or "") for doc_id, text in expected])

    deduplicated_df = drop_repeated_passages(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [row for row in expected if row[0] != 12],
    )
    assert (
        deduplicate_passages(odd_docs.limit(0)).collect()
        == drop_repeated_passages(odd_docs.limit(0)).collect()
        == []
    )


def test_preserves_unique_texts_and_removes_long_duplicates_in_sample_data(
    spark, sample_dir
):
    originals = dict(
        collect_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    seen_short_shingles = set()
    seen_long_shingles = set()
    for row in sorted(queries.deduplicated_texts(spark, sample_dir).collect()):
        doc_shingles = shingles(originals[row.doc_id], 28)
        if seen_short_shingles.isdisjoint(doc_shingles) and len(
            set(doc_shingles)
        ) == len(doc_shingles):
            assert row.text == originals[row.doc_id]
        assert seen_long_shingles.isdisjoint(shingles(row.text, 50))
        seen_short_shingles.update(doc_shingles)
        seen_long_shingles.update(shingles(originals[row.doc_id], 50))
