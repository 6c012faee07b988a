"""Score text quality with a compression-based classifier.

One zstandard dictionary is trained on high-quality text and one on low-quality text. Each text is compressed with both,
in fixed-size windows so that the dictionaries stay effective on long texts. The bytes saved by the good dictionary, per
input byte, are mapped to a probability by logistic calibration on held-out labelled rows. The compression ratio is a
second feature, because highly repetitive text compresses equally well with any dictionary.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from garimpo.llm.texts import select_id_and_text, sanitize_text
from garimpo.plans.scratch import materialize
from garimpo.sources.formats import create_small_df

SAMPLE_ROWS = 20_000
DICTIONARY_ROWS = 1_000
WINDOW_BYTES = 512
DICTIONARY_BYTES = 64 * 2**10

_COMPRESSION_LEVEL = 3
# Additive smoothing for noisy short texts: count this many extra bytes, compressed 2:1 by both dictionaries.
_SMOOTHING_BYTES = WINDOW_BYTES // 2


def _iter_windows(text: str) -> Iterator[bytes]:
    content = text.encode()
    return (
        content[start : start + WINDOW_BYTES]
        for start in range(0, len(content), WINDOW_BYTES)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        compression_dict,
        write_content_size=False,
        write_dict_id=False,
    )


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries of at most ``DICTIONARY_BYTES``, with calibration weights for the features from ``measures``."""

    good_dictionary: bytes
    bad_dictionary: bytes
    slopes: tuple[float, ...] = (0.0, 0.0)
    intercept: float = 0.0

    def measures(self, texts: pa.Array) -> np.ndarray:
        """Return each text's features, per input byte: bytes saved by the good dictionary and mean compressed size."""
        compress_good = _create_compressor(self.good_dictionary).compress
        compress_bad = _create_compressor(self.bad_dictionary).compress
        features = np.empty((len(texts), 2))
        for i, text in enumerate(texts):
            raw_size = _SMOOTHING_BYTES
            good_size = _SMOOTHING_BYTES / 2
            bad_size = _SMOOTHING_BYTES / 2
            for window in _iter_windows(text.as_py()):
                raw_size += len(window)
                good_size += len(compress_good(window))
                bad_size += len(compress_bad(window))
            features[i] = (bad_size - good_size) / raw_size, (
                bad_size + good_size
            ) / 2 / raw_size
        return features

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is high quality. Null and empty texts favour neither dictionary."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    (self.measures(texts) * self.slopes).sum(axis=1) + self.intercept
                )
            )

        return F.arrow_udf(predict_proba, "double")(sanitize_text(text))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_rows: int, dictionary_rows: int
) -> DataFrame:
    """Sample up to ``sample_rows`` labelled documents, split into training (``for_dictionary``) and calibration."""
    mean_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = (
        valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        .collect()
    )
    ids_by_label = [
        [row.doc_id for row in sampled_labels if row.label == label] for label in (0, 1)
    ]
    # Balance the classes so that neither dictionary compresses better just because it had more training data.
    rows_per_class = min(dictionary_rows, *(len(ids[::2]) for ids in ids_by_label))
    rows = [
        (doc_id, label, True)
        for label in (0, 1)
        for doc_id in ids_by_label[label][::2][:rows_per_class]
    ]
    rows += [
        (doc_id, label, False)
        for label in (0, 1)
        for doc_id in ids_by_label[label][1::2]
    ]
    split_df = create_small_df(
        docs.sparkSession,
        rows,
        StructType.fromDDL("doc_id long, label int, for_dictionary boolean"),
    )
    sample = select_id_and_text(docs).join(F.broadcast(split_df), "doc_id")
    return materialize(
        sample.groupBy(*split_df.columns).agg(F.min("text").alias("text"))
    )


def _collect_training_windows(sample: DataFrame, label: int) -> list[bytes]:
    """Collect the distinct windows of one label's dictionary training texts, in pseudo-random order."""
    texts = (
        sample.filter(F.col("for_dictionary") & (F.col("label") == label))
        .select("text")
        .toArrow()["text"]
    )
    return sorted(
        {window for text in texts for window in _iter_windows(text.as_py())},
        key=xxhash.xxh3_128_digest,
    )


def _train_dictionary(windows: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, windows, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to a raw-content dictionary.
        return b" ".join([b"", *windows])[:DICTIONARY_BYTES]


def _fit_platt_scaling(features: np.ndarray, is_good: np.ndarray) -> list[float]:
    """Fit the Platt scaling slopes and intercept. Smoothed targets keep them finite for separable classes."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    if not (num_good and num_bad):
        return [0.0, 0.0, float(np.log((num_good + 1) / (num_bad + 1)))]
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    inputs, weights = np.column_stack([features, np.ones(len(features))]), np.zeros(3)

    def log_loss(candidate_weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ candidate_weights)
            - targets * (inputs @ candidate_weights)
        ).sum()

    # Newton's method, with a line search in case a full step overshoots.
    for _ in range(30):
        predicted = _sigmoid(inputs @ weights)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - predicted))[0]
        weights = min(
            (weights + step_size * step for step_size in (0, 1, 1 / 2, 1 / 8, 1 / 64)),
            key=log_loss,
        )
    return weights.tolist()


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    dictionary_rows: int = DICTIONARY_ROWS,
) -> CompressionClassifier:
    """Fit a classifier on the full texts of a pseudo-random sample of the labelled documents.

    Half of each class is held out for calibration. The dictionaries are trained on a balanced subset of the rest.

    Labels that are null, conflict, or have a null id or no matching document are ignored. Duplicate labels count once,
    and documents that share an id are deduplicated to the minimum text. Unless both classes have at least two examples,
    every text gets the same score, which is 0.5 if there are no labels. Scores depend only on the text; other columns
    are ignored.

    Args:
        labels: Rows with ``doc_id`` and ``label``, 1 for good and 0 for bad.
        sample_rows: Maximum number of labelled documents to sample.
        dictionary_rows: Maximum number of sampled documents used to train each dictionary. Only these texts are
            collected to the driver.
    """
    sample = _sample_labelled_docs(docs, labels, sample_rows, dictionary_rows)
    uncalibrated = CompressionClassifier(
        *(
            _train_dictionary(_collect_training_windows(sample, label))
            for label in (1, 0)
        )
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            saving, size = uncalibrated.measures(batch["text"]).T
            yield pa.record_batch(
                {"saving": saving, "size": size, "label": batch["label"]}
            )

    calibration_df = sample.filter("NOT for_dictionary").mapInArrow(
        extract_features, "saving double, size double, label int"
    )
    calibration_data = np.array(sorted(calibration_df.collect())).reshape(-1, 3)
    *slopes, intercept = _fit_platt_scaling(
        calibration_data[:, :2], calibration_data[:, 2] == 1
    )
    return replace(uncalibrated, slopes=tuple(slopes), intercept=intercept)


def filter_by_quality(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, unchanged and including duplicates.

    Null and empty texts all get the same score, and long texts are not truncated. No column is added, so there are no
    name collisions. Empty input gives empty output.
    """
    return docs.filter(classifier.score("text") >= threshold)
