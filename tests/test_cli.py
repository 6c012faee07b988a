"""End-to-end CLI tests, from the landing folder to an export."""

import pytest

from garimpo import schemas
from garimpo.cli import main
from tests.support import (
    company,
    read_csv_records,
    establishment,
    make_landed_month,
    to_local_path,
    partner,
    write_table,
)


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command in a separate Spark session and returns its stdout."""
    session = spark.newSession()

    def run_command(*args) -> str:
        assert main([str(arg) for arg in args], session) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_commands_run_end_to_end(run, tmp_path):
    establishments = [establishment("1", cnae_principal="5611201"), establishment("2")]
    for file in make_landed_month(
        "2026-01", establishments, [company("1"), company("2")], [partner("1", "p001")]
    ):
        (tmp_path / "landing" / file["file_path"]).parent.mkdir(
            parents=True, exist_ok=True
        )
        (tmp_path / "landing" / file["file_path"]).write_bytes(file["file_bytes"])
    workspace_args = ("--workspace", tmp_path / "work")

    run(
        "extract",
        *workspace_args,
        "--landing",
        tmp_path / "landing",
        "--activity",
        "5611201",
    )
    run(
        "qualify",
        *workspace_args,
        "--as-of",
        "2013-01-01",
        "--weights",
        0,
        100,
        0,
        0,
        0,
        0,
        0,
        0,
    )
    delivery_dir = run("deliver", *workspace_args, "--format", "csv").strip()
    export_dir = run(
        "export", *workspace_args, "--view", "uf_SP", "--layout", "contacts"
    ).strip()
    search_output = run(
        "sql",
        *workspace_args,
        "SELECT * FROM partner_search(:name)",
        "--parameter",
        "name",
        "lima",
    )

    assert [
        lead["lead_score"]
        for lead in read_csv_records(f"{delivery_dir}/segments/segment=base")
    ] == ["20.0"]
    assert [contact["telefone_e164"] for contact in read_csv_records(export_dir)] == [
        "+551130000000"
    ]
    assert "EMPRESA 1" in search_output and "EMPRESA 2" not in search_output

    run("publish", *workspace_args, "--schema", "by_command")
    assert "1000100" in run("lookup", *workspace_args, "uf", "SP", "RJ")
    assert "1000100" in run("lookup", *workspace_args, "lead_score", "--at-least", 20)
    assert "1000100" not in run("lookup", *workspace_args, "lead_score", "--above", 20)
    assert "1000100" in run(
        "lookup",
        *workspace_args,
        "lead_score",
        "--at-least",
        20,
        "--within",
        "uf",
        "SP",
        "RJ",
    )
    assert "1000100" not in run(
        "lookup",
        *workspace_args,
        "lead_score",
        "--at-least",
        20,
        "--within",
        "uf",
        "RJ",
    )
    (version,) = (folder.name for folder in (tmp_path / "work/serving").glob("v*"))
    assert (
        run(
            "restore",
            *workspace_args,
            "--schema",
            "restored_by_command",
            "--version",
            version,
        ).strip()
        == version
    )
    assert "R$ 1,000,000" in run(
        "page", *workspace_args, "--view", "uf_SP", "--down-to", 50
    )
    assert "unneeded" in run("storage", *workspace_args)

    dossier_output = run("dossiers", *workspace_args, "--ids", "1000100", "unknown")
    assert "EMPRESA 1" in dossier_output and "ANA LIMA" in dossier_output
    write_table(tmp_path / "outcomes.parquet", schemas.LEAD_OUTCOMES, [])
    calling_lists_dir = run(
        "suppress", *workspace_args, "--outcomes", tmp_path / "outcomes.parquet"
    ).strip()
    assert [
        lead["cnpj"] for lead in read_csv_records(f"{calling_lists_dir}/open.csv")
    ] == ["1000100"]

    (tmp_path / "rules.json").write_text(
        '{"least_capital": 2000000, "priority_states": ["BA"]}'
    )
    run("qualify", *workspace_args, "--rules", tmp_path / "rules.json")
    segments_dir = (
        to_local_path(run("deliver", *workspace_args, "--format", "csv").strip())
        / "segments"
    )
    assert [
        lead["motivo_exclusao"]
        for lead in read_csv_records(segments_dir / "segment=blacklist")
    ] == ["capital<2M"]
    assert [folder.name for folder in segments_dir.glob("segment=uf_*")] == [
        "segment=uf_BA"
    ]


def test_query_command_writes_result_to_parquet(spark, run, awkward_dir, tmp_path):
    run("query", "top_leads", "--data", awkward_dir, "--output", tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 100


def test_expected_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["publish", "--workspace", str(tmp_path)], spark) == 1
    assert "Run the qualification first." in capsys.readouterr().err
