"""Tests for lookups on published tables: results, data skipping, and atomic publication and rollback."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from garimpo import schemas
from garimpo.errors import MissingInputError, OutputExistsError, UnknownRequestError
from garimpo.jobs import lookups
from garimpo.jobs.cleanup import clean_workspace
from garimpo.jobs.dossiers import write_dossiers
from garimpo.jobs.layout import Workspace
from garimpo.jobs.lookups import LAYOUTS, LOOKUPS, MAX_IN_LIST_VALUES, ValueRange
from garimpo.jobs.qualification import qualify, load_current_run
from garimpo.jobs.serving import (
    load_latest_publication,
    publish_tables,
    restore_publication,
)
from garimpo.plans.clustering import z_ordered
from garimpo.plans.scratch import materialize
from garimpo.sources import files
from tests.support import (
    assert_same_rows,
    current,
    list_file_mtimes,
    collect_rows,
    count_scanned_rows,
    table,
)

NUM_ROWS = 100_000


def _pad_to_schema(rows, schema, **expressions: str):
    """Build a DataFrame from the given column expressions, filling the rest of the schema with nulls."""
    columns = (
        F.expr(expressions.get(field.name, "NULL")).cast(field.dataType)
        for field in schema
    )
    return rows.select(*columns).toDF(*schema.names)


def _make_company_run(spark, company_id: str):
    """Build the leads and partners DataFrames for a single company."""
    return (
        _pad_to_schema(spark.range(1), schema, cnpj_basico=f"'{company_id}'")
        for schema in (schemas.LEADS, schemas.PARTNERS)
    )


@pytest.fixture(scope="module")
def tables(spark):
    """Synthetic tables with uncorrelated columns, so sorting by one does not cluster another by chance."""
    leads = _pad_to_schema(
        spark.range(NUM_ROWS),
        schemas.LEADS,
        cnpj_basico="lpad(id div 2, 8, '0')",
        cnpj="concat(lpad(id div 2, 8, '0'), '000', id % 2, '00')",
        uf="concat('S', pmod(hash(id, 1), 27))",
        municipio="if(id % 10 = 0, 7107, nullif(pmod(hash(id, 2), 300), 0))",
        lead_score="pmod(hash(id, 3), 1000) / 10",
        capital_social="if(id % 3 = 0, 1e4, exp(pmod(hash(id, 4), 20000) / 1000))",
        nome_grupo_economico="concat('GRUPO ', nullif(pmod(hash(id, 5), 900), 0))",
    )
    id_exprs = {
        "cnpj_basico": "lpad(id div 2, 8, '0')",
        "cpf_cnpj_socio": "concat('***', pmod(hash(id), 30000))",
    }
    return {
        "leads": materialize(leads),
        "partners": materialize(
            _pad_to_schema(spark.range(NUM_ROWS), schemas.PARTNERS, **id_exprs)
        ),
    }


@pytest.fixture(scope="module")
def served(spark, tables, tmp_path_factory):
    workspace = Workspace(str(tmp_path_factory.mktemp("lookups")))
    publish_tables(*tables.values(), workspace.serving, "lookups", rows_per_group=100)
    return load_latest_publication(spark, workspace)


@pytest.mark.parametrize(
    ("name", "sought", "condition", "most_read"),
    [
        ("cnpj", ["00012345000100"], "= '00012345000100'", 0.003),
        ("cnpj_basico", ["00012345", "00012345", None], "= '00012345'", 0.005),
        (
            "cnpj_basico",
            [f"000{n}000" for n in range(10, 40)],
            "RLIKE '000[1-3].000'",
            0.08,
        ),
        ("uf", "S7", "= 'S7'", 0.05),
        ("municipio", ["123"], "= '123'", 0.2),
        ("nome_grupo_economico", ["GRUPO 5", "grupo 6"], "= 'GRUPO 5'", 0.005),
        (
            "lead_score",
            ValueRange(at_least=61.0, below=62.0),
            "BETWEEN 61 AND 61.95",
            0.3,
        ),
        ("lead_score", [61.5, 70], "IN (61.5, 70)", 0.45),
        (
            "capital_social",
            ValueRange(above=1e7, at_most=1.2e7),
            "BETWEEN 1e7 AND 1.2e7",
            0.3,
        ),
        ("partner_company", ["00012345"], "= '00012345'", 0.003),
        ("partner_id", ["***77", "***20000"], "IN ('***77', '***20000')", 0.005),
    ],
)
def test_selective_lookup_returns_matches_and_skips_most_rows(
    served, tables, name, sought, condition, most_read
):
    layout, column = LOOKUPS[name]
    expected = tables[LAYOUTS[layout].table].filter(f"{column} {condition}").collect()
    result_df = served.lookup(name, sought)
    assert_same_rows(result_df, expected)
    assert 0 < len(expected) <= count_scanned_rows(result_df) <= most_read * NUM_ROWS


def test_combined_filters_scan_fewer_rows_than_any_single_filter(served, tables):
    criteria = {
        "municipio": "7107",
        "lead_score": ValueRange(at_least=90.0),
        "capital_social": ValueRange(above=1e7),
    }
    expected = (
        tables["leads"]
        .filter("municipio = '7107' AND lead_score >= 90 AND capital_social > 1e7")
        .collect()
    )
    result_df = served.matching(criteria)
    assert_same_rows(result_df, expected)
    min_single_filter_rows = min(
        count_scanned_rows(served.lookup(*criterion)) for criterion in criteria.items()
    )
    assert (
        0 < len(expected) <= count_scanned_rows(result_df) <= min_single_filter_rows / 5
    )


def test_lookups_combine_across_layouts_but_not_across_tables(spark, served, tables):
    company_ids_df = spark.range(20_000).selectExpr("lpad(id, 8, '0') AS cnpj_basico")
    result_df = served.matching(
        {
            "uf": ["S1", "S2"],
            "cnpj_basico": company_ids_df,
            "lead_score": ValueRange(below=5.0),
        }
    )
    assert_same_rows(
        result_df,
        tables["leads"].filter(
            "uf IN ('S1', 'S2') AND cnpj_basico < '00020000' AND lead_score < 5"
        ),
    )
    for criteria in ({}, {"uf": "S1", "partner_id": "***77"}):
        with pytest.raises(UnknownRequestError, match="all of leads"):
            served.matching(criteria)


def test_lookup_prunes_files_by_value_range(served, monkeypatch):
    assert len(served.table("partners").inputFiles()) >= 5
    result_df = served.lookup("partner_company", ["00012345"])
    assert len(result_df.inputFiles()) == 1
    for out_of_range_df in (
        served.lookup("partner_company", ["99999999"]),
        served.lookup("lead_score", ValueRange(above=100.0)),
    ):
        assert out_of_range_df.inputFiles() == out_of_range_df.collect() == []
    monkeypatch.setattr(lookups, "MOST_LISTED_FILES", 0)
    assert_same_rows(served.lookup("partner_company", ["00012345"]), result_df)


@pytest.mark.parametrize("companies", [0, 3, MAX_IN_LIST_VALUES + 1])
def test_lookup_by_dataframe_returns_each_row_once_and_writes_nothing(
    spark, served, tables, companies
):
    mtimes_before = list_file_mtimes(served.folder)
    company_ids_df = spark.range(2 * companies).selectExpr(
        "explode(array(lpad(id div 2, 8, '0'), NULL)) AS cnpj_basico"
    )
    expected = tables["partners"].filter(F.col("cnpj_basico") < f"{companies:08}")
    assert_same_rows(served.lookup("partner_company", company_ids_df), expected)
    assert list_file_mtimes(served.folder) == mtimes_before


def test_rejects_unknown_lookup_and_unpublished_workspace(spark, served, tmp_path):
    with pytest.raises(UnknownRequestError, match="partner_id"):
        served.lookup("email", ["a@b.c"])
    with pytest.raises(MissingInputError, match="Publish"):
        load_latest_publication(spark, Workspace(str(tmp_path)))


def test_z_order_sorts_by_quadrant_and_preserves_rows(spark):
    grid_df = table(
        spark, "x double, y string", [(10.0**x, y) for x in range(4) for y in "abcd"]
    )
    cell_order = "".join(
        f"{len(str(int(x)))}{y} " for x, y in z_ordered(grid_df, ["x", "y"]).collect()
    )
    assert cell_order == "1a 2a 1b 2b 3a 4a 3b 4b 1c 2c 1d 2d 3c 4c 3d 4d "
    nulls_df = table(spark, grid_df.schema, [(None, None), (None, None), (None, "a")])
    assert_same_rows(z_ordered(nulls_df, ["x", "y"]), nulls_df)


def test_publish_switches_all_tables_atomically(spark, tmp_path, monkeypatch):
    publish_tables(*_make_company_run(spark, "old"), str(tmp_path), "switching")
    original_sql, snapshots = SparkSession.sql, []
    company_ids_query = " UNION ALL ".join(
        f"SELECT cnpj_basico FROM switching.{name}" for name in LAYOUTS
    )

    def run_sql_and_snapshot(session, *args, **kwargs):
        result = original_sql(session, *args, **kwargs)
        snapshots.append(collect_rows(original_sql(spark, company_ids_query)))
        return result

    with monkeypatch.context() as patch:
        patch.setattr(SparkSession, "sql", run_sql_and_snapshot)
        publish_tables(*_make_company_run(spark, "new"), str(tmp_path), "switching")
    old, new = ([(company_id,)] * len(LAYOUTS) for company_id in ("old", "new"))
    assert (
        snapshots == [old] * snapshots.count(old) + [new] * snapshots.count(new)
        and old in snapshots
        and new in snapshots
    )
    assert spark.sql("SHOW TABLES IN switching LIKE 'publication_v*'").count() == len(
        LAYOUTS
    )


@pytest.mark.parametrize("failing", ["ANALYZE", "FUNCTION"])
def test_failed_publish_keeps_previous_version_and_can_be_retried(
    spark, tmp_path, monkeypatch, failing
):
    workspace = Workspace(str(tmp_path))
    original_sql = SparkSession.sql
    publish_tables(*_make_company_run(spark, "old"), workspace.serving, "failing")

    def run_sql_or_fail(session, statement, **kwargs):
        if failing in statement and "partner" in statement:
            raise InterruptedError
        return original_sql(session, statement, **kwargs)

    def get_company_ids(read_table) -> set[str]:
        return {read_table(name).first().cnpj_basico for name in LAYOUTS}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SparkSession, "sql", run_sql_or_fail)
        publish_tables(*_make_company_run(spark, "new"), workspace.serving, "failing")
    assert get_company_ids(lambda name: spark.table(f"failing.{name}")) == {"old"}
    assert get_company_ids(load_latest_publication(spark, workspace).table) == {"old"}

    publish_tables(*_make_company_run(spark, "new"), workspace.serving, "failing")
    assert (
        get_company_ids(lambda name: spark.table(f"failing.{name}"))
        == get_company_ids(load_latest_publication(spark, workspace).table)
        == {"new"}
    )


def _get_served_company_ids(spark, workspace: Workspace, schema: str) -> set[str]:
    """Return the company IDs found in the schema's tables or through the workspace's lookups."""
    catalog_df = spark.sql(
        " UNION ".join(f"SELECT cnpj_basico FROM {schema}.{name}" for name in LAYOUTS)
    )
    lookup_df = (
        load_latest_publication(spark, workspace)
        .lookup("partner_company", ValueRange())
        .select("cnpj_basico")
    )
    return {company_id for (company_id,) in catalog_df.union(lookup_df).collect()}


def test_restore_skips_rolled_back_versions_and_cleanup_keeps_served_files(
    spark, tmp_path
):
    workspace = Workspace(str(tmp_path))
    publish_tables(*_make_company_run(spark, "good"), workspace.serving, "undoing")
    good_version = current(spark, workspace.serving)
    good_mtimes = list_file_mtimes(good_version)
    for company_id in ("bad", "worse"):
        publish_tables(
            *_make_company_run(spark, company_id), workspace.serving, "undoing"
        )
        rolled_back_version = current(spark, workspace.serving)
        assert restore_publication(spark, workspace, "undoing") == good_version.name
    with pytest.raises(MissingInputError, match="no earlier"):
        restore_publication(spark, workspace, "undoing")

    statuses = [
        status
        for (status,) in collect_rows(clean_workspace(spark, workspace), "status")
    ]
    assert statuses == ["served", "unneeded", "unneeded", "unneeded", "served"]
    with pytest.raises(MissingInputError, match="complete"):
        restore_publication(spark, workspace, "undoing", rolled_back_version.name)
    assert _get_served_company_ids(spark, workspace, "undoing") == {"good"}
    assert list_file_mtimes(good_version) == good_mtimes and not list(
        current(spark, workspace.serving).glob("**/*.parquet")
    )


def test_promoting_version_from_another_schema_is_atomic(spark, tmp_path, monkeypatch):
    workspace = Workspace(str(tmp_path))
    publish_tables(*_make_company_run(spark, "new"), workspace.serving, "trial")
    trial_version = current(spark, workspace.serving)
    publish_tables(*_make_company_run(spark, "old"), workspace.serving, "sales")

    def fail_to_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", fail_to_commit)
        restore_publication(spark, workspace, "sales", trial_version.name)
    assert _get_served_company_ids(spark, workspace, "sales") == {"old"}
    restore_publication(spark, workspace, "sales", trial_version.name)
    assert _get_served_company_ids(spark, workspace, "sales") == {"new"}

    with pytest.raises(UnknownRequestError, match=trial_version.name):
        restore_publication(spark, workspace, "sales", "v000009")
    # Simulate corruption by truncating a data file.
    next(trial_version.glob("partners/*.parquet")).write_bytes(b"")
    with pytest.raises(MissingInputError, match="complete"):
        restore_publication(spark, workspace, "elsewhere", trial_version.name)


def test_publish_replaces_external_tables_but_not_managed_tables_or_user_views(
    spark, tmp_path
):
    for schema in ("plain", "managed", "foreign"):
        spark.sql(f"CREATE SCHEMA `{schema}`")
    spark.range(1).write.saveAsTable("plain.leads", path=str(tmp_path / "theirs"))
    spark.range(1).write.saveAsTable("managed.partners")
    spark.sql("CREATE VIEW foreign.leads AS SELECT 1 AS id")

    publish_tables(*_make_company_run(spark, "new"), str(tmp_path / "ours"), "plain")
    assert spark.table("plain.leads").first().cnpj_basico == "new" and list_file_mtimes(
        tmp_path / "theirs"
    )
    for schema in ("managed", "foreign"):
        with pytest.raises(OutputExistsError, match=schema):
            publish_tables(
                *_make_company_run(spark, "new"), str(tmp_path / "ours"), schema
            )


def test_dossiers_for_selected_ids_match_full_run_without_rewriting_tables(
    spark, awkward, tmp_path
):
    workspace = Workspace(str(tmp_path))
    qualify(awkward.extract, awkward.partners, workspace, awkward.scoring)
    all_dossiers = write_dossiers(spark, workspace).collect()
    selected_dossiers = [
        max(all_dossiers, key=lambda dossier: (dossier.partners, dossier.cnpj)),
        max(all_dossiers),
    ]
    mtimes_before = list_file_mtimes(load_current_run(spark, workspace).folder)

    ids_df = table(
        spark, schemas.WATCHLIST, [(dossier.cnpj,) for dossier in selected_dossiers]
    )
    assert_same_rows(write_dossiers(spark, workspace, ids_df), selected_dossiers)
    assert list_file_mtimes(load_current_run(spark, workspace).folder) == mtimes_before
    output_names = {path.name for path in current(spark, workspace.dossiers).iterdir()}
    assert output_names == {"profiles", "links", "rosters", "groups"}


def test_all_layouts_use_zstd_compression(served):
    for layout in LAYOUTS:
        part_files = [
            path
            for path in list_file_mtimes(f"{served.folder}/{layout}")
            if path.suffix == ".parquet"
        ]
        assert {
            pq.read_metadata(path).row_group(0).column(0).compression
            for path in part_files
        } == {"ZSTD"}
