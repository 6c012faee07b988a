"""Streaming jobs over incoming establishment shards. They apply the same rules as the batch pipeline."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from garimpo.config import DEVELOPERS_SECTOR, Scoring, Sector
from garimpo.functions.contacts import NO_PHONE
from garimpo.functions.registry import establishment_id, in_sector, parse_date
from garimpo.operators.accounts import lead_sort_key, score_from_sort_key
from garimpo.operators.contacts import with_cleaned_phone
from garimpo.operators.exclusion import qualified, with_exclusion_reason
from garimpo.operators.extract import join_companies
from garimpo.operators.features import score_leads
from garimpo.plans.key_filter import build_bloom_filter
from garimpo.plans.ordering import ascending_order, sorted_evenly
from garimpo.plans.scratch import materialize, materialize_with_metrics
from garimpo.schemas import COMPANIES, DATE, DOUBLE, EXTRACT, LONG, build_schema
from garimpo.sources.batches import BatchedTable
from garimpo.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamOptions, start_stream
from garimpo.streaming.sinks import UpsertTable, write_once

_ROUTED_LEADS_SCHEMA = build_schema(
    "cnpj razao_social uf capital_social lead_score motivo_exclusao",
    capital_social=DOUBLE,
    lead_score=DOUBLE,
)
_OPENINGS_SCHEMA = build_schema(
    "uf opening_month establishments", opening_month=DATE, establishments=LONG
)
_CALL_LIST_SCHEMA = build_schema(
    "telefone cnpj lead_score leads", lead_score=DOUBLE, leads=LONG
)


class ShardScorer:
    """Scores a micro-batch of establishments as leads, shuffling only the batch and its matching companies.

    The required company columns are materialized once, sorted by join key. Each batch scans them once, filtered by a
    bounded-size Bloom filter of its keys, and detects its own skewed keys (large chains).
    """

    def __init__(
        self, companies: DataFrame, scoring: Scoring, sector: Sector = DEVELOPERS_SECTOR
    ):
        company_columns = [name for name in COMPANIES.names if name in EXTRACT.names]
        self._companies = materialize(
            sorted_evenly(
                companies.select(*company_columns), ascending_order("cnpj_basico")
            )
        )
        self._sector = sector
        self.scoring = scoring

    def score(self, establishments: DataFrame) -> DataFrame:
        join_key = F.col("cnpj_basico")
        batch_df, key_range = materialize_with_metrics(
            establishments.filter(in_sector(self._sector)),
            first=F.min(join_key),
            last=F.max(join_key),
        )
        # Registry shards are range-partitioned by ID, so this filter skips most of the company files.
        companies_in_range = self._companies.filter(
            join_key.between(F.lit(key_range["first"]), F.lit(key_range["last"]))
        )
        candidate_companies = companies_in_range.filter(
            build_bloom_filter(batch_df, "cnpj_basico")(join_key)
        )
        return score_leads(join_companies(batch_df, candidate_companies), self.scoring)


class LeadRouter:
    """Appends each scored lead to the ``qualified`` or the ``excluded`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.qualified = BatchedTable(
            spark, f"{folder}/qualified", _ROUTED_LEADS_SCHEMA
        )
        self.excluded = BatchedTable(spark, f"{folder}/excluded", _ROUTED_LEADS_SCHEMA)

    def start(
        self,
        shards: DataFrame,
        scorer: ShardScorer,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        return start_stream(shards, self._folder, partial(self._route, scorer), options)

    def read(self) -> DataFrame:
        """Return the union of the qualified and excluded leads."""
        return self.qualified.read().unionByName(self.excluded.read()).drop("batch")

    def _route(
        self, scorer: ShardScorer, establishments: DataFrame, batch_id: int
    ) -> None:
        leads = with_exclusion_reason(
            scorer.score(establishments), scorer.scoring.rules
        ).select(*_ROUTED_LEADS_SCHEMA.names)
        leads.persist()
        try:
            write_once(
                self.qualified, leads.filter("motivo_exclusao IS NULL"), batch_id
            )
            write_once(
                self.excluded, leads.filter("motivo_exclusao IS NOT NULL"), batch_id
            )
        finally:
            leads.unpersist()


class OpeningCounts:
    """Counts the sector's distinct establishments by state and opening month, ignoring duplicate deliveries."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._counts = BatchedTable(spark, f"{folder}/counts", _OPENINGS_SCHEMA)

    def start(
        self,
        establishments: DataFrame,
        sector: Sector = DEVELOPERS_SECTOR,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        opening_month = F.trunc(parse_date(F.col("data_inicio_atividade")), "month")
        counts = (
            establishments.filter(in_sector(sector))
            .select(
                "uf",
                opening_month.alias("opening_month"),
                establishment_id().alias("cnpj"),
            )
            .dropna(subset=["opening_month", "cnpj"])
            .dropDuplicates()
            .groupBy("uf", "opening_month")
            .agg(F.count("*").alias("establishments"))
        )
        return start_stream(
            counts, self._folder, partial(write_once, self._counts), options, "complete"
        )

    def read(self) -> DataFrame:
        return self._counts.latest()


def _best_lead_per_phone(calls: DataFrame) -> DataFrame:
    best_lead = F.min(lead_sort_key())
    aggregations = (
        best_lead["cnpj"].alias("cnpj"),
        score_from_sort_key(best_lead).alias("lead_score"),
        F.sum("leads").alias("leads"),
    )
    return calls.groupBy("telefone").agg(*aggregations)


class CallList:
    """Maintains the best qualified lead so far and the qualified lead count for each phone number."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._calls = UpsertTable(
            spark,
            f"{folder}/calls",
            _CALL_LIST_SCHEMA,
            key=["telefone"],
            combine=_best_lead_per_phone,
        )

    def start(
        self,
        shards: DataFrame,
        scorer: ShardScorer,
        options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ) -> StreamingQuery:
        return start_stream(shards, self._folder, partial(self._add, scorer), options)

    def read(self) -> DataFrame:
        return self._calls.read()

    def _add(
        self, scorer: ShardScorer, establishments: DataFrame, batch_id: int
    ) -> None:
        leads = with_cleaned_phone(
            qualified(scorer.score(establishments), scorer.scoring.rules)
        )
        calls = leads.filter(F.col("telefone") != NO_PHONE).withColumn(
            "leads", F.lit(1)
        )
        self._calls.upsert(_best_lead_per_phone(calls), batch_id)
