"""Tests that streaming jobs match the batch result across failures and restarts."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from garimpo import schemas
from garimpo.sources import landing
from garimpo.sources.batches import BatchedTable
from garimpo.sources.tables import INPUT_SCHEMAS
from garimpo.streaming.archives import ArchiveIngestion
from garimpo.streaming.conversions import ConversionMonitor
from garimpo.streaming.leads import CallList, LeadRouter, OpeningCounts, ShardScorer
from garimpo.streaming.runner import StreamOptions, replay_table, stream_shards
from garimpo.streaming.sinks import UpsertTable
from tests.support import (
    SCORING,
    assert_same_rows,
    company,
    get_expected_rows,
    establishment,
    make_landed_month,
    collect_plan_metrics,
    collect_rows,
    table,
    write_table,
)


def scored(shards, inputs):
    return [shards, ShardScorer(inputs.table("empresas"), inputs.scoring)]


@pytest.mark.parametrize(
    ("query", "job_class", "source", "arguments"),
    [
        ("stream_lead_scoring", LeadRouter, "estabelecimentos", scored),
        ("stream_best_lead_per_phone", CallList, "estabelecimentos", scored),
        (
            "stream_sector_openings",
            OpeningCounts,
            "estabelecimentos",
            lambda shards, _: [shards],
        ),
        (
            "stream_conversion_by_score",
            ConversionMonitor,
            "lead_outcomes",
            lambda shards, inputs: [shards, inputs.scored_leads],
        ),
    ],
)
def test_recovers_from_failures_before_and_after_commit(
    spark, awkward, tmp_path, monkeypatch, query, job_class, source, arguments
):
    rows = pq.read_table(awkward.path(source)).to_pylist()
    schema = INPUT_SCHEMAS[source]
    original_commit = BatchedTable.commit

    def write_shard_and_run(shard_id: int):
        write_table(
            tmp_path / "shards" / f"{shard_id}.parquet", schema, rows[shard_id::3]
        )
        job = job_class(spark, str(tmp_path / "job"))
        job.start(
            *arguments(
                stream_shards(spark, str(tmp_path / "shards"), schema, 1), awkward
            )
        ).awaitTermination()
        return job

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_second_batch(batched_table, batch_id):
        original_commit(batched_table, batch_id)
        if batch_id == 1:
            raise InterruptedError

    for shard_id, failing_commit in enumerate(
        [fail_before_commit, fail_after_second_batch]
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(BatchedTable, "commit", failing_commit)
            write_shard_and_run(shard_id)

    assert_same_rows(
        write_shard_and_run(2).read(), get_expected_rows(awkward.folder, query)
    )


def test_counts_update_after_each_micro_batch(spark, tmp_path):
    shards = tmp_path / "shards"
    shards.mkdir()
    job = OpeningCounts(spark, str(tmp_path / "job"))
    options = StreamOptions(every="100 milliseconds")
    streaming_query = job.start(
        stream_shards(spark, str(shards), schemas.ESTABLISHMENTS, partitions=2),
        options=options,
    )
    try:
        for company_ids, expected in [("ab", 2), ("bc", 3)]:
            table(
                spark, schemas.ESTABLISHMENTS, map(establishment, company_ids)
            ).write.mode("append").parquet(str(shards))
            streaming_query.processAllAvailable()
            assert collect_rows(job.read()) == [("SP", date(2010, 1, 1), expected)]
    finally:
        streaming_query.stop()
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_redelivered_archives_load_once_and_partial_archives_stay_pending(
    spark, tmp_path
):
    establishments_archive, companies_archive = make_landed_month(
        "2026-01", [establishment("1")], [company("1")]
    )
    job = ArchiveIngestion(spark, str(tmp_path / "raw"))
    deliveries = [
        (
            [establishments_archive, {**companies_archive, "file_bytes": b"PK"}],
            [(companies_archive["file_path"], "partial")],
        ),
        ([establishments_archive, companies_archive, companies_archive], []),
    ]
    for index, (files, expected_pending) in enumerate(deliveries):
        write_table(
            tmp_path / "landed" / f"{index}.parquet", schemas.LANDED_FILES, files
        )
        job.start(
            stream_shards(spark, str(tmp_path / "landed"), schemas.LANDED_FILES)
        ).awaitTermination()
        assert collect_rows(job.awaited(), "file_path", "status") == expected_pending
    assert [job.store.table(family).count() for family in landing.FAMILIES] == [1, 1, 0]


def test_upserts_keep_the_latest_row_across_compactions(spark, tmp_path):
    schema = schemas.build_schema("key value")
    upsert_table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], batches_per_compaction=2
    )
    expected = {}
    for batch_id, keys in enumerate(["ab", "bc", "", "a", "cd"]):
        updates = dict.fromkeys(keys, str(batch_id))
        expected |= updates
        upsert_table.upsert(table(spark, schema, updates.items()), batch_id)
        assert_same_rows(upsert_table.read(), expected.items())
    assert all(
        "batch=3" in path or "batch=4" in path
        for path in upsert_table.read().inputFiles()
    )


def test_replay_emits_all_rows_in_multiple_micro_batches(spark, awkward, tmp_path):
    batch_sizes = []
    writer = replay_table(
        spark, awkward.path("empresas"), schemas.COMPANIES
    ).writeStream.trigger(availableNow=True)
    counting_writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    counting_writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert (
        len(batch_sizes) == 3 and sum(batch_sizes) == awkward.table("empresas").count()
    )


def test_micro_batch_shuffles_only_matching_companies(spark, as_if_large):
    scorer = ShardScorer(
        table(spark, schemas.COMPANIES, map(company, "abcdef")), SCORING
    )
    leads = scorer.score(
        table(spark, schemas.ESTABLISHMENTS, map(establishment, "bbe"))
    )
    assert sorted(collect_rows(leads, "razao_social")) == [
        ("EMPRESA b",),
        ("EMPRESA b",),
        ("EMPRESA e",),
    ]

    assert collect_plan_metrics(
        leads, "ShuffleExchangeExec", "shuffleRecordsWritten", "razao_social"
    ) == [2]
    assert (
        len(
            collect_plan_metrics(
                leads, "FileSourceScanExec", "numFiles", "razao_social"
            )
        )
        == 1
    )
    assert not collect_plan_metrics(leads, "BroadcastExchangeExec", "numOutputRows")
