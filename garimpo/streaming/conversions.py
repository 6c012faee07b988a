"""Track conversions by score band as outcomes arrive, to check that higher-scoring leads convert better."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from garimpo.plans.scratch import materialize
from garimpo.schemas import DATE, LONG, build_schema
from garimpo.sources.batches import BatchedTable
from garimpo.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, start_stream
from garimpo.streaming.sinks import write_once

SCORE_BAND_WIDTH = 10
UNMATCHED_SCORE_BAND = -1

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 10**6
_COUNT_COLUMNS = ("contacts", "decided", "conversions")
_WEEKLY_COUNTS_SCHEMA = build_schema(
    ["week_start", "score_band", *_COUNT_COLUMNS], default=LONG, week_start=DATE
)


def _utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's week in UTC, regardless of the session time zone."""
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp_col) / _MICROSECONDS_PER_DAY).cast("int")
    )
    return F.trunc(utc_date, "week")


class ConversionMonitor:
    """Counts contacts, decided contacts and conversions by contact week and score band, deduplicated by outcome ID."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._counts = BatchedTable(spark, f"{folder}/counts", _WEEKLY_COUNTS_SCHEMA)

    def start(
        self,
        outcomes: DataFrame,
        scored_leads: DataFrame,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        """Start the query on a stream of outcomes. Score bands are materialized once, not recomputed per micro-batch."""
        score_band = F.floor(F.max("lead_score") / SCORE_BAND_WIDTH) * SCORE_BAND_WIDTH
        score_bands = materialize(
            scored_leads.groupBy("cnpj").agg(score_band.alias("score_band"))
        )
        deduplicated_outcomes = outcomes.dropDuplicates(["outcome_id"])
        return start_stream(
            deduplicated_outcomes,
            self._folder,
            partial(self._add, score_bands),
            options,
        )

    def read(self) -> DataFrame:
        return self._counts.latest()

    def _add(self, score_bands: DataFrame, outcomes: DataFrame, batch_id: int) -> None:
        """Add a micro-batch to the stored counts, pre-aggregating by CNPJ to avoid skew in the join."""
        counts_by_cnpj = outcomes.groupBy(
            _utc_week_start("contacted_at").alias("week_start"), "cnpj"
        ).agg(
            F.count("*").alias("contacts"),
            F.count("converted").alias("decided"),
            F.count_if("converted").alias("conversions"),
        )
        counts_by_cnpj = materialize(counts_by_cnpj)
        # With the batch size known, Spark can broadcast it for the semi join and avoid shuffling the much larger lead table.
        contacted_bands = score_bands.join(counts_by_cnpj, "cnpj", "left_semi")
        batch_counts = (
            counts_by_cnpj.join(contacted_bands, "cnpj", "left")
            .fillna(UNMATCHED_SCORE_BAND, "score_band")
            .drop("cnpj")
        )
        grouped_counts = (
            self._counts.latest()
            .unionByName(batch_counts)
            .groupBy("week_start", "score_band")
        )
        write_once(
            self._counts,
            grouped_counts.agg(
                *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
            ),
            batch_id,
        )
