"""Write the monthly delivery for the sales team: twelve overlapping segments and their index."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from garimpo.config import DEFAULT_RULES, Rules
from garimpo.operators.reports import build_segment_index
from garimpo.operators.segments import (
    DELIVERY_COLUMNS,
    build_delivery_segments,
    fan_out_segments,
)
from garimpo.plans.concurrency import run_concurrently
from garimpo.sources.formats import read_csv, read_parquet, write_csv, write_parquet
from garimpo.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

FILE_FORMATS = {"parquet": (write_parquet, read_parquet), "csv": (write_csv, read_csv)}


def write_index(
    leads: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the segment row counts, run totals and generation timestamp to ``index``, and return the stored table."""
    index = build_segment_index(leads, build_delivery_segments(rules).values(), rules)
    index = index.withColumn("generated_at", F.current_timestamp())
    write_parquet(index, f"{folder}/index")
    return read_parquet(leads.sparkSession, f"{folder}/index", index.schema)


def _cluster_by_segment(segment_rows: DataFrame) -> DataFrame:
    """Sort each partition by segment, as the partitioned write requires, preserving row order within segments."""
    with_row_id = segment_rows.withColumn("_place", F.monotonically_increasing_id())
    return with_row_id.sortWithinPartitions("segment", "_place").drop("_place")


def deliver_segments(
    leads: DataFrame,
    folder: str,
    file_format: str = "parquet",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Commit a new version of the delivery to ``folder`` and return the stored rows.

    Each segment is written to the partition ``segments/segment=<name>``, with part files in the segment's sort order,
    and listed in ``index``. ``file_format`` is ``parquet``, or ``csv`` for teams that work in spreadsheets.
    """
    spark = leads.sparkSession
    write, read = FILE_FORMATS[file_format]
    segment_rows = _cluster_by_segment(
        fan_out_segments(
            leads,
            build_delivery_segments(rules).values(),
            DELIVERY_COLUMNS,
            in_order=True,
        )
    )
    with VersionedFolder(spark, folder).new_version() as version:
        segments_folder = f"{version}/segments"
        _, index = run_concurrently(
            spark,
            [
                partial(write, segment_rows, segments_folder, ["segment"]),
                partial(write_index, leads, version, rules),
            ],
        )
        row_counts = dict(index.select("segment", "segment_rows").collect())
        for name, row_count in row_counts.items():
            if row_count == 0:
                write(
                    segment_rows.drop("segment").limit(0),
                    f"{segments_folder}/segment={name}",
                )
    logger.info("Delivered segments to %s with these sizes: %s", version, row_counts)
    return read(spark, segments_folder, segment_rows.schema).select(
        *segment_rows.columns
    )
