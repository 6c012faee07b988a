"""Tests for published outputs: CSV export, the sales delivery and the SQL interface."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from garimpo import schemas
from garimpo.errors import MissingInputError, NotReadOnlyError, OutputExistsError
from garimpo.jobs import qualification
from garimpo.jobs.delivery import deliver_segments
from garimpo.jobs.extraction import write_extraction, load_extraction
from garimpo.jobs.layout import Workspace
from garimpo.jobs.qualification import (
    QualificationReport,
    qualify,
    qualify_extract,
    load_current_run,
)
from garimpo.jobs.serving import publish_tables, publish_workspace, run_read_only
from garimpo.operators.reports import rank_states
from garimpo.operators.saved_sql import SAVED_QUERIES, run_saved_query
from garimpo.operators.segments import DELIVERY_SEGMENTS
from garimpo.queries import publishing
from garimpo.queries.definitions import with_shared_ctes
from garimpo.sources.formats import read_csv, write_csv
from garimpo.sources.landing import list_landing_folder
from tests.support import (
    SCORING,
    assert_same_rows,
    company,
    read_csv_records,
    current,
    get_expected_rows,
    connect_duckdb,
    establishment,
    make_extract,
    get_executed_plan,
    make_leads,
    partner,
    collect_rows,
    settings,
    table,
)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge cases that commonly break CSV readers and writers.
    values = [
        None,
        "",
        " padded ",
        '"',
        'a,"b"',
        "back\\",
        '\\"',
        "l\nf",
        "cr\r\nlf",
        "\r",
    ]
    values += ["#hash", "007", "NA", "null", "a\0b", "long " * 5000, "�✓"]
    rows = [
        (first, 12345678.91 * len(first or ""), last)
        for first in values
        for last in values
    ] + [(None, None, None)]
    source_df = table(spark, "first string, amount double, last string", rows)
    write_csv(source_df, str(tmp_path))

    assert_same_rows(read_csv(spark, str(tmp_path), source_df.schema), rows)
    assert not any("E" in record["amount"] for record in read_csv_records(tmp_path))
    external_reader_rows = [
        (record["first"], record["last"]) for record in read_csv_records(tmp_path)
    ]
    assert_same_rows(
        external_reader_rows, [(first or "", last or "") for first, _, last in rows]
    )


def test_read_csv_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "sizes.csv").write_bytes(b"file_path,advertised_bytes\r\na.zip,7\r\n")
    assert collect_rows(read_csv(spark, str(tmp_path), schemas.ADVERTISED_SIZES)) == [
        ("a.zip", 7)
    ]


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    write_csv(table(spark, "b string, a string", [("1", "2")]), str(tmp_path))
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), schemas.build_schema("a b")).collect()


def test_missing_input_errors_name_the_upstream_step(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Download"):
        list_landing_folder(spark, str(tmp_path / "absent"))
    with pytest.raises(MissingInputError, match="Run the extraction"):
        qualify_extract(spark, Workspace(str(tmp_path)), SCORING)
    with pytest.raises(MissingInputError, match="Run the qualification"):
        publish_workspace(spark, Workspace(str(tmp_path)))


def test_qualification_works_without_a_partner_file(spark, tmp_path):
    workspace = Workspace(str(tmp_path))
    write_extraction(
        workspace, make_extract(spark, [establishment("001")], [company("001")])
    )

    assert qualify_extract(spark, workspace, SCORING) == QualificationReport(
        leads=1, qualified=1, partners=0, groups=0
    )
    leads = load_current_run(spark, workspace).leads
    assert collect_rows(leads, "cnpj_basico", "qtd_socios", "qtd_empresas_grupo") == [
        ("001", 0, 0)
    ]
    assert {path.split(".", 1)[1] for path in leads.inputFiles()} == {"snappy.parquet"}


def _delivery_sort_key(segment: str, lead: dict) -> tuple:
    score_key = (-float(lead["lead_score"]), not lead["cnpj"], lead["cnpj"] or "")
    group_key = (-int(lead["qtd_empresas_grupo"]), lead["nome_grupo_economico"])
    return group_key + score_key if segment == "grupos" else score_key


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_segment_files_are_sorted_and_match_index(
    spark, awkward_leads, tmp_path, as_if_large, file_format
):
    delivered_df = deliver_segments(awkward_leads, str(tmp_path), file_format)
    index = pq.read_table(current(spark, tmp_path) / "index").to_pylist()
    segment_counts = dict(delivered_df.groupBy("segment").count().collect())
    assert {
        entry["segment"]: entry["segment_rows"] for entry in index
    } == segment_counts

    for entry in index:
        segment_dir = (
            current(spark, tmp_path) / "segments" / f"segment={entry['segment']}"
        )
        parts = (
            pq.ParquetFile(path).read().to_pylist()
            for path in sorted(segment_dir.glob("part-*"))
        )
        leads = (
            read_csv_records(segment_dir)
            if file_format == "csv"
            else [lead for part in parts for lead in part]
        )
        sort_keys = [_delivery_sort_key(entry["segment"], lead) for lead in leads]
        assert (
            sort_keys == sorted(sort_keys)
            and len(sort_keys) == entry["segment_rows"] > 0
        )
        assert entry["generated_at"] is not None


def test_delivery_replaces_previous_version_and_keeps_empty_segments(
    spark, awkward_leads, tmp_path
):
    deliver_segments(awkward_leads, str(tmp_path))
    delivered_df = deliver_segments(
        make_leads(spark, [establishment("1")], [company("1", "1,00")]), str(tmp_path)
    )
    assert collect_rows(delivered_df, "segment", "motivo_exclusao") == [
        ("blacklist", "capital<50k")
    ]
    segment_dirs = current(spark, tmp_path).glob("segments/segment=*")
    assert {segment_dir.name for segment_dir in segment_dirs} == {
        f"segment={name}" for name in DELIVERY_SEGMENTS
    }


@pytest.fixture(scope="class")
def published(spark, awkward, awkward_leads, tmp_path_factory):
    """Publish the edge-case registry dataset over an older version of the tables."""
    serving_dir = str(tmp_path_factory.mktemp("serving"))
    publish_tables(
        make_leads(spark, [establishment("1", uf="AC")], [company("1")]),
        awkward.partners.limit(1),
        serving_dir,
    )
    publish_tables(awkward_leads, awkward.partners, serving_dir)


@pytest.mark.usefixtures("published")
class TestServedTables:
    def test_tables_have_all_rows_columns_and_statistics(
        self, spark, awkward, awkward_leads
    ):
        expected_df = awkward_leads.withColumn(
            "data_inicio_atividade", awkward_leads.data_inicio_atividade.cast("string")
        )
        assert_same_rows(spark.table("leads").select(*schemas.LEADS.names), expected_df)
        assert_same_rows(spark.table("partners"), awkward.partners)
        with settings(spark, {"spark.sql.cbo.enabled": "true"}):
            for name, df in {
                "leads": awkward_leads,
                "partners": awkward.partners,
            }.items():
                assert (
                    spark.table(name)
                    ._jdf.queryExecution()
                    .optimizedPlan()
                    .stats()
                    .rowCount()
                    .get()
                    == df.count()
                )

    def test_lookup_predicates_are_pushed_down(self, spark):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plan = get_executed_plan(
                spark.sql(
                    "SELECT cnpj FROM leads WHERE uf = 'RJ' AND cnpj_basico = '00000000'"
                )
            )
        assert "EqualTo(uf,RJ)" in plan and "EqualTo(cnpj_basico,00000000)" in plan
        assert plan.count("FileScan") == 1

    @pytest.mark.parametrize(
        ("name", "key"),
        [
            ("leads_by_group", "nome_grupo_economico"),
            ("partners_by_id", "cpf_cnpj_socio"),
        ],
    )
    def test_lookup_tables_match_base_table_and_are_sorted_by_key(
        self, spark, name, key
    ):
        assert_same_rows(spark.table(name), spark.table(name.partition("_")[0]))
        part_files = sorted(spark.table(name).inputFiles())
        keys = [
            value
            for path in part_files
            for value in pq.read_table(path)[key].drop_null()
        ]
        assert (
            [value.as_py() for value in keys]
            == sorted(value.as_py() for value in keys)
            != []
        )

    @pytest.mark.parametrize(
        "name", [name for name, query in SAVED_QUERIES.items() if not query.parameters]
    )
    def test_saved_queries_match_their_definitions(self, spark, awkward_dir, name):
        assert_same_rows(spark.table(name), get_expected_rows(awkward_dir, name))

    def test_saved_partner_search_binds_any_term_as_a_literal(
        self, spark, awkward, awkward_dir
    ):
        hits = sorted(get_expected_rows(awkward_dir, "partner_search"))
        tables = {name: spark.table(name) for name in ("leads", "partners")}
        for search_id, term in collect_rows(
            awkward.table("search_requests")
            .select("search_id", "partner_term")
            .dropna()
        ):
            expected = [hit[2:] for hit in hits if hit[0] == search_id]
            assert (
                collect_rows(
                    run_read_only(
                        spark, "SELECT * FROM partner_search(term => :t)", {"t": term}
                    )
                )
                == expected
            )
            assert (
                collect_rows(run_saved_query("partner_search", tables, term=term))
                == expected
            )

    def test_adhoc_sql_preserves_order_and_allows_trailing_comment_or_semicolon(
        self, spark
    ):
        statement = (
            "SELECT DISTINCT uf FROM leads WHERE regiao = :region ORDER BY uf DESC"
        )
        for suffix in (";", " -- {southern} states"):
            states_df = run_read_only(spark, statement + suffix, {"region": "Sul"})
            assert collect_rows(states_df) == [("SC",), ("RS",), ("PR",)]

    @pytest.mark.parametrize(
        "statement",
        [
            "DROP TABLE leads",
            "INSERT OVERWRITE partners SELECT * FROM partners WHERE false",
            "WITH p AS (SELECT * FROM partners) INSERT INTO partners SELECT * FROM p",
            "FROM partners INSERT INTO partners SELECT *",
            "SELECT 1); DROP TABLE leads; SELECT (1",
            "SET spark.sql.ansi.enabled = false",
        ],
    )
    def test_rejects_non_query_statements(self, spark, statement):
        with pytest.raises(NotReadOnlyError):
            run_read_only(spark, statement)


def test_adhoc_sql_example_matches_duckdb(spark, awkward_dir):
    statement = with_shared_ctes(
        publishing.PARTNER_ROLES_BY_REGION_SQL.replace(" :", " $")
    )
    with connect_duckdb(awkward_dir) as connection:
        expected = connection.execute(
            statement, dict(publishing.HIGH_SCORE_PARAMS)
        ).fetchall()
    assert expected
    assert_same_rows(publishing.adhoc_sql(spark, awkward_dir), expected)


def with_failing_column(df, column="cnpj_basico"):
    """Replace a column with an expression that raises an error when evaluated."""
    return df.withColumn(
        column,
        F.when(F.col(column) == "never", "").otherwise(F.raise_error("injected")),
    )


def test_failed_write_preserves_previous_outputs(spark, tmp_path, monkeypatch):
    workspace = Workspace(str(tmp_path))
    partners = table(spark, schemas.PARTNERS, [partner("1", "p001")])
    old_extract, new_extract = (
        make_extract(spark, [establishment(company_id)], [company(company_id)])
        for company_id in "12"
    )
    write_extraction(workspace, old_extract, partners)
    qualify_extract(spark, workspace, SCORING)
    leads = load_current_run(spark, workspace).leads
    deliver_segments(leads, workspace.delivery)
    publish_workspace(spark, workspace, "survivor")

    monkeypatch.setattr(
        qualification, "build_leads", lambda *_: with_failing_column(leads)
    )
    for failing_write in (
        lambda: write_extraction(
            workspace, with_failing_column(new_extract), partners.limit(0)
        ),
        lambda: write_extraction(workspace, new_extract, with_failing_column(partners)),
        lambda: qualify(new_extract, partners.limit(0), workspace, SCORING),
        lambda: deliver_segments(with_failing_column(leads), workspace.delivery),
        lambda: publish_tables(
            with_failing_column(leads), partners.limit(0), workspace.serving, "survivor"
        ),
    ):
        with pytest.raises(Exception, match="injected"):
            failing_write()

    run = load_current_run(spark, workspace)
    segments_df = spark.read.parquet(
        str(current(spark, workspace.delivery) / "segments")
    )
    served_dfs = spark.table("survivor.leads"), spark.table("survivor.partners")
    for output_df in (
        *load_extraction(spark, workspace),
        run.leads,
        run.partners,
        segments_df,
        *served_dfs,
    ):
        assert set(collect_rows(output_df, "cnpj_basico")) == {("1",)}


def test_uncommitted_output_is_treated_as_missing(spark, tmp_path):
    workspace = Workspace(str(tmp_path))
    partners = with_failing_column(
        table(spark, schemas.PARTNERS, [partner("1", "p001")])
    )
    extract = make_extract(spark, [establishment("1")], [company("1")])
    with pytest.raises(Exception, match="injected"):
        write_extraction(workspace, extract, partners)
    with pytest.raises(MissingInputError, match="Run the extraction"):
        qualify_extract(spark, workspace, SCORING)
    with pytest.raises(Exception, match="injected"):
        qualify(extract, partners, workspace, SCORING)
    with pytest.raises(MissingInputError, match="Run the qualification"):
        publish_workspace(spark, workspace)


def test_write_csv_does_not_overwrite_non_empty_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(OutputExistsError):
        write_csv(table(spark, "a string", []), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_saved_queries_in_custom_schema_handle_empty_state_and_large_capital(
    spark, tmp_path
):
    partner_rows = [partner("1", "p001")]
    leads = make_leads(
        spark,
        [establishment("1", uf="")],
        [company("1", "1000000000000000000,00")],
        partner_rows,
    )
    publish_tables(
        leads, table(spark, schemas.PARTNERS, partner_rows), str(tmp_path), "edges"
    )

    def run_query(statement: str) -> list[tuple]:
        return collect_rows(run_read_only(spark, statement, schema="edges"))

    assert (
        run_query("TABLE state_ranking")
        == collect_rows(rank_states(leads))
        == [("", 1, 1e9, 1e12, 65.0)]
    )
    assert (
        run_query("SELECT count(*) FROM top_leads")
        == run_query("SELECT count(*) FROM partner_search('lima')")
        == [(1,)]
    )
    assert spark.catalog.currentDatabase() == "default"
