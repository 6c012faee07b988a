"""Test the compression-based quality classifier. The corrupted texts are synthetic."""

import math

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from garimpo.llm import quality, queries
from garimpo.llm.quality import fit_classifier, filter_by_quality
from tests.llm.corpora import prose
from tests.support import assert_same_rows, collect_rows, table

DOCS = "doc_id long, text string"
LABELS = "doc_id long, label int"


def junk(seed: int, words: int) -> str:
    return prose(seed, words).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def docs(spark):
    return table(
        spark,
        DOCS,
        [
            (doc_id, (prose if doc_id % 4 else junk)(doc_id, 150))
            for doc_id in range(300)
        ],
    )


@pytest.fixture(scope="module")
def labels() -> list[tuple]:
    return [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


@pytest.fixture(scope="module")
def classifier(spark, docs, labels):
    return fit_classifier(docs, table(spark, LABELS, labels), sample_rows=150)


def test_filters_out_labelled_and_unlabelled_junk(docs, classifier):
    assert_same_rows(
        filter_by_quality(docs, classifier, 0.3), docs.filter("doc_id % 4 > 0")
    )


def test_score_uses_entire_text(spark, classifier):
    texts = [(0, prose(1, 500) + junk(2, 50_000)), (1, junk(3, 500) + prose(4, 50_000))]
    assert collect_rows(
        filter_by_quality(table(spark, DOCS, texts), classifier, 0.5), "doc_id"
    ) == [(1,)]


def test_fit_is_unaffected_by_invalid_labels_and_partitioning(
    spark, docs, labels, classifier
):
    noisy_labels = [
        *labels * 2,
        (None, 1),
        (250, None),
        (251, 0),
        (251, 1),
        (252, 7),
        (9999, 0),
    ]
    assert (
        fit_classifier(
            docs.repartition(5), table(spark, LABELS, noisy_labels), sample_rows=150
        )
        == classifier
    )


def test_scores_match_reference_implementation(odd_docs, classifier):
    def get_compressed_size(content: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            3, zstd_dict, write_content_size=False, write_dict_id=False
        ).compress
        return 128 + sum(
            len(compress(content[start : start + 512]))
            for start in range(0, len(content), 512)
        )

    for text, score in collect_rows(
        odd_docs.select("text", classifier.score("text").alias("chance"))
    ):
        content = (text or "").encode()
        good_size, bad_size = (
            get_compressed_size(content, d)
            for d in (classifier.good_dictionary, classifier.bad_dictionary)
        )
        logit = (
            np.dot(
                classifier.slopes, [bad_size - good_size, (bad_size + good_size) / 2]
            )
            / (len(content) + 256)
            + classifier.intercept
        )
        assert math.isclose(score, 1 / (1 + math.exp(-logit)))


def test_dictionaries_train_on_equal_numbers_of_full_texts_regardless_of_length_or_duplicates(
    spark, monkeypatch
):
    texts = {
        doc_id: prose(doc_id, 300_000) if doc_id < 6 else junk(doc_id, 100)
        for doc_id in range(20)
    }
    docs = table(spark, DOCS, [*texts.items()] * 2)
    labels = table(spark, LABELS, [(n, int(n < 6)) for n in texts])
    training_sets = []
    monkeypatch.setattr(
        quality,
        "_train_dictionary",
        lambda windows: training_sets.append(set(windows)) or b" ",
    )
    fit_classifier(docs, labels, dictionary_rows=2)

    for windows in training_sets:
        source_texts = [
            text.encode() for text in texts.values() if text.encode()[:512] in windows
        ]
        assert len(source_texts) == 2 and sum(map(len, windows)) == sum(
            map(len, source_texts)
        )


def test_edge_case_documents_get_valid_probabilities(odd_docs, classifier):
    scores = dict(
        collect_rows(odd_docs.select("text", classifier.score("text").alias("chance")))
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert_same_rows(filter_by_quality(odd_docs, classifier, 0), odd_docs)
    assert filter_by_quality(odd_docs.limit(0), classifier, 0).collect() == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 1 / 2), ([(0, 1), (1, 1), (3, 1), (4, 1), (5, 0)], 3 / 4)]
)
def test_too_few_labels_give_constant_score(spark, odd_docs, known, score):
    score_col = fit_classifier(odd_docs, table(spark, LABELS, known)).score("text")
    assert_same_rows(odd_docs.select(score_col.alias("chance")).distinct(), [(score,)])


def test_held_out_scores_on_sample_data_are_accurate_and_calibrated(spark, sample_dir):
    labelled_df = queries.quality_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    label, predicted, score = np.array(
        collect_rows(
            labelled_df.filter(F.col("held_out")), "quality", "predicted", "score"
        )
    ).T
    assert (predicted == (score >= 0.3)).all() and (predicted == label).mean() > 0.93
    assert np.square(score - label).mean() < label.var() / 2
