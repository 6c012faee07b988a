"""Turn raw documents into training sequences: quality filtering, near-duplicate removal, substring dedup and packing.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back as the next stage's input,
which truncates lineage so that losing an executor only recomputes the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garimpo.llm.chunk_dedup import drop_repeated_passages
from garimpo.llm.quality import filter_by_quality
from garimpo.llm.queries import (
    QUALITY_THRESHOLD,
    pack_training_sequences,
    train_quality_classifier,
    read_table,
)
from garimpo.llm.simhash import drop_near_duplicates
from garimpo.plans.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a compression classifier trained on the labels in ``sf_dir``.

    Null and empty texts get the same score, and long texts are scored without truncation. Duplicate rows are kept or
    dropped together. Other columns pass through regardless of name, and empty input gives empty output.
    """
    return filter_by_quality(
        docs, train_quality_classifier(spark, docs, sf_dir), QUALITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group.

    Null, empty and blank texts are deduplicated to one row, as are duplicate rows. Long texts are fingerprinted without
    truncation. Other columns pass through regardless of name, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, and recompute ``n_chars``.

    Null and empty texts are unchanged; documents emptied by this stage are dropped. Long texts are searched without
    truncation. Rows with the same id and text get the same result. Other columns pass through regardless of name, and
    empty input gives empty output.
    """
    return drop_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position in a sequence.

    A null or empty text yields only the end-of-document token, and a long one is split into chunks without losing
    tokens. Duplicate rows are packed separately. Other columns are ignored, and empty input gives empty output.
    """
    return pack_training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
