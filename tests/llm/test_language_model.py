"""Test the compact integer encodings against NumPy arrays, and the n-gram model against a dict-based reference."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from garimpo.llm import language_model, queries
from garimpo.llm.elias_fano import EliasFano, PackedInts
from garimpo.llm.language_model import fit_language_model
from garimpo.llm.model_files import map_sections, write_sections
from garimpo.llm.ngram_trie import Smoothing
from garimpo.plans.scratch import get_checkpoint_dir
from tests.llm.brute_force import ReferenceNgramModel
from tests.llm.corpora import prose
from tests.support import (
    assert_same_rows,
    list_file_mtimes,
    to_local_path,
    collect_rows,
    table,
)

DOCS_SCHEMA = "doc_id long, text string"
INT_LISTS = st.lists(st.integers(0, 300) | st.integers(0, 2**50), max_size=400)


@settings(deadline=None)
@given(INT_LISTS, INT_LISTS)
def test_encoded_sequences_round_trip_and_find_successors(values, targets):
    sorted_values = np.array(sorted(values), np.int64)
    indices = np.arange(len(values))
    assert (
        PackedInts(PackedInts.encode(np.array(values, np.int64)))[indices].tolist()
        == values
    )

    sequence = EliasFano(EliasFano.encode(sorted_values))
    targets = np.array(targets + values, np.int64)
    successors, is_equal = sequence.successor(targets)
    assert sequence[indices].tolist() == sorted(values)
    assert successors.tolist() == np.searchsorted(sorted_values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, sorted_values).tolist()


def test_elias_fano_is_compact_and_readable_from_memory_mapped_file(tmp_path):
    values = np.cumsum(np.random.default_rng(0).integers(500, size=100_000))
    path = write_sections(
        f"file:{tmp_path}/a b", [np.zeros(0, np.uint64), EliasFano.encode(values)]
    )
    assert 8 * to_local_path(path).stat().st_size < 12.5 * len(values)
    assert (EliasFano(map_sections(path)[1])[np.arange(len(values))] == values).all()


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a b c", "b a", ""], 3, *Smoothing())
    for context in [(b"a", b"b"), (b"c", b"a"), (b"",), (b"new", b"new")]:
        assert sum(
            model.probability((*context, word))
            for word in (b"a", b"b", b"c", b"", b"?")
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, odd_docs, odd_rows, order):
    reference = ReferenceNgramModel([text for _, text in odd_rows], order, *Smoothing())
    rows = [
        *odd_rows,
        (200, prose(20, 300)),
        (201, "never seen ONE"),
        (202, "again one two again again words"),
    ]
    model = fit_language_model(odd_docs, order, shard_tokens=2500)
    actual = sorted(
        collect_rows(model.score(table(spark, DOCS_SCHEMA, rows))),
        key=lambda row: str(row[:2]),
    )
    expected = sorted(
        ((doc_id, *reference.scores(text)) for doc_id, text in rows),
        key=lambda row: str(row[:2]),
    )

    assert (
        model.vocabulary.tokens == reference.totals[()]
        and len(model.vocabulary.files) > 1
    )
    assert_same_rows([row[:4] for row in actual], [row[:4] for row in expected])
    # Each quantised factor of a token's probability is off by at most 1.1%.
    assert all(
        abs(row[4] - ref_row[4]) <= 0.0048 * (order - 1) * row[1]
        for row, ref_row in zip(actual, expected)
    )


def test_merging_skewed_bigram_in_parts_preserves_scores(spark):
    texts = [
        " ".join(f"of the w{doc_id * 7 + position}" for position in range(20))
        for doc_id in range(100)
    ]
    docs = table(spark, DOCS_SCHEMA, enumerate(texts))
    assert_same_rows(
        fit_language_model(docs, shard_tokens=500).score(docs),
        fit_language_model(docs).score(docs),
    )


@pytest.mark.parametrize("order", [2, 4])
def test_distributed_lookup_matches_memory_mapped_scores(spark, odd_docs, order):
    model = fit_language_model(
        odd_docs.filter("doc_id % 3 = 1"), order, shard_tokens=2500
    )
    docs = odd_docs
    assert_same_rows(model.score(docs, most_mapped_shards=0), model.score(docs))
    assert model.score(docs.limit(0), most_mapped_shards=0).collect() == []


def test_large_model_file_opens_do_not_scale_with_block_count(spark, monkeypatch):
    docs = table(
        spark, DOCS_SCHEMA, [(doc_id, prose(doc_id, 1000)) for doc_id in range(24)]
    ).repartition(12)
    model = fit_language_model(docs, shard_tokens=2500)
    open_count = spark.sparkContext.accumulator(0)

    def spy_map_sections(path: str):
        open_count.add(1)
        return map_sections(path)

    monkeypatch.setattr(language_model, "map_sections", spy_map_sections)
    assert len(model.score(docs, most_mapped_shards=4).collect()) == 24
    assert (
        open_count.value == len(model.trie_files) + 2 * len(model.vocabulary.files) > 12
    )


def test_fit_with_distributed_vocabulary_lookup_gives_same_model(odd_docs):
    mmap_model, lookup_model = (
        fit_language_model(odd_docs, shard_tokens=2500, most_mapped_shards=limit)
        for limit in (256, 0)
    )
    assert_same_rows(lookup_model.score(odd_docs), mmap_model.score(odd_docs))
    assert fit_language_model(odd_docs.limit(0), most_mapped_shards=0).trie_files == [
        None
    ]


def test_small_model_in_remote_storage_is_not_reread_per_block(spark, monkeypatch):
    docs = table(
        spark, DOCS_SCHEMA, [(doc_id, prose(doc_id, 1000)) for doc_id in range(24)]
    ).repartition(12)
    open_count = spark.sparkContext.accumulator(0)

    def spy_map_sections(path: str):
        open_count.add(1)
        return map_sections(path)

    monkeypatch.setattr(language_model, "map_sections", spy_map_sections)
    monkeypatch.setattr(language_model, "is_mappable", lambda path: False)
    model = fit_language_model(docs, shard_tokens=2500)
    num_tries = len(model.trie_files)
    num_vocabulary_shards = len(model.vocabulary.files)
    assert open_count.value == num_tries + 2 * num_vocabulary_shards
    assert len(model.score(docs).collect()) == 24
    assert open_count.value == 2 * (num_tries + 2 * num_vocabulary_shards)


def test_distributed_lookup_leaves_no_tokens_or_requests_on_disk(spark):
    docs = table(
        spark, DOCS_SCHEMA, [(doc_id, prose(doc_id, 5000)) for doc_id in range(24)]
    )
    folders = [
        get_checkpoint_dir(spark),
        *spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString(),
    ]
    existing_files = {path for folder in folders for path in list_file_mtimes(folder)}
    scores_df = fit_language_model(docs, most_mapped_shards=0).score(
        docs, most_mapped_shards=0
    )
    assert len(scores_df.collect()) == 24

    new_files = {
        path for folder in folders for path in list_file_mtimes(folder)
    } - existing_files
    non_model_bytes = sum(
        path.stat().st_size
        for path in new_files
        if path.suffix != ".bin" and path.exists()
    )
    assert non_model_bytes < 24 * 5000


def test_batching_distributed_lookups_preserves_scores(spark, monkeypatch):
    texts = [
        " ".join(f"of the w{doc_id * 7 + position}" for position in range(20))
        for doc_id in range(100)
    ]
    docs = table(spark, DOCS_SCHEMA, enumerate(texts)).repartition(4)
    expected = collect_rows(fit_language_model(docs).score(docs))
    monkeypatch.setattr(language_model, "WAVE_BYTES", 1)
    monkeypatch.setattr(language_model, "MOST_WAVES", 3)
    model = fit_language_model(docs, shard_tokens=500, most_mapped_shards=0)
    assert len({path.rpartition("/")[0] for path in model.trie_files if path}) > 1
    assert_same_rows(model.score(docs, most_mapped_shards=0), expected)


def test_empty_training_set_treats_all_tokens_as_unknown(spark, odd_docs):
    model = fit_language_model(odd_docs.limit(0))
    for max_mapped_shards in (0, 1):
        assert collect_rows(
            model.score(
                table(spark, DOCS_SCHEMA, [(1, "two words")]), max_mapped_shards
            )
        ) == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(odd_docs.limit(0)).collect() == []


def test_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 10 == 0) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline) > 0
