"""Helpers for building small tables and comparing results."""

import csv
import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from garimpo import Scoring, schemas
from garimpo.operators.extract import extract_sector
from garimpo.operators.leads import build_leads
from garimpo.queries.definitions import build_definition_sql, with_shared_ctes
from garimpo.sources.formats import create_small_df
from garimpo.sources.versions import VersionedFolder

SCORING = Scoring(date(2026, 3, 1))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = [
        tuple(map(row.get, schema.names)) if isinstance(row, Mapping) else row
        for row in rows
    ]
    return create_small_df(spark, values, schema).repartition(3)


def write_table(path: Path, schema: StructType, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def assert_column_mapping(
    spark: SparkSession,
    function: Callable[[Column], Column],
    expected: Mapping,
    value_type: str = "string",
) -> None:
    """Assert that a column function maps each key of ``expected`` to its value."""
    input_df = table(spark, f"value {value_type}", [(value,) for value in expected])
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect()) == expected
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns or df.columns).collect()]


def _sort_key(row: Sequence) -> str:
    return repr(
        [
            float(f"{cell:.9g}") + 0.0 if isinstance(cell, float) else cell
            for cell in row
        ]
    )


def _cells_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both sides have the same rows, including duplicates, in any order. Doubles use a small tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(side) if isinstance(side, DataFrame) else map(tuple, side),
            key=_sort_key,
        )
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _cells_equal(*cells) for cells in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_reference_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run DuckDB SQL on ``data_dir``. The statement may reference the query definitions' shared CTEs."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(statement)).fetchall()


def get_expected_rows(data_dir: str, query_name: str) -> list[tuple]:
    """Return a query's expected rows by running its SQL definition in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_definition_sql(query_name)).fetchall()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session configuration for the duration of a block."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_plan_metrics(
    df: DataFrame, operator: str, metric: str, output_contains: str = ""
) -> list[int]:
    """Run a query and return ``metric`` for each ``operator`` node whose output columns contain ``output_contains``."""

    def walk_plan(node) -> Iterator:
        yield node
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            yield from walk_plan(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df = df.select("*")
    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    matching_nodes = (
        node for node in nodes if node.getClass().getSimpleName() == operator
    )
    return [
        node.metrics().apply(metric).value()
        for node in matching_nodes
        if output_contains in node.output().toString()
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows a query reads from files after partition pruning and data skipping."""
    return sum(collect_plan_metrics(df, "FileSourceScanExec", "numOutputRows"))


def list_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(str(folder)).rglob("*")
        if path.is_file()
    }


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def current(spark: SparkSession, folder: str | Path) -> Path:
    """Return the local path of an output's current committed version."""
    return to_local_path(VersionedFolder(spark, str(folder)).current())


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all queries run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_execution_id, iter_executions()
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


def read_csv_records(folder: str | Path) -> list[dict[str, str]]:
    """Read a CSV folder's part files in order, without Spark, as an external consumer would."""
    records = []
    for part in sorted(to_local_path(str(folder)).glob("part-*")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records


def establishment(
    root: str | None, branch: str | None = "0001", **fields: str | None
) -> dict:
    """Build a synthetic record for an active head office in the target sector, with a phone number."""
    return {
        "cnpj_basico": root,
        "cnpj_ordem": branch,
        "cnpj_dv": "00",
        "matriz_filial": "1",
        "situacao_cadastral": "02",
        "data_inicio_atividade": "20100101",
        "cnae_principal": "4110700",
        "uf": "SP",
        "ddd1": "11",
        "telefone1": "30000000",
        **fields,
    }


def company(
    root: str | None, capital: str | None = "1000000,00", **fields: str | None
) -> dict:
    """Build a synthetic company record with enough capital to qualify."""
    return {
        "cnpj_basico": root,
        "razao_social": f"EMPRESA {root}",
        "capital_social": capital,
        **fields,
    }


def partner(
    root: str | None,
    partner_id: str | None,
    name: str | None = "ANA LIMA",
    **fields: str | None,
) -> dict:
    """Build a synthetic partner record for an individual."""
    return {
        "cnpj_basico": root,
        "tipo_socio": "2",
        "nome_socio": name,
        "cpf_cnpj_socio": partner_id,
        **fields,
    }


def make_extract(
    spark: SparkSession, establishments: Iterable[Mapping], companies: Iterable[Mapping]
) -> DataFrame:
    return extract_sector(
        table(spark, schemas.ESTABLISHMENTS, establishments),
        table(spark, schemas.COMPANIES, companies),
    )


def make_leads(
    spark: SparkSession,
    establishments: Iterable[Mapping],
    companies: Iterable[Mapping],
    partners: Iterable[Mapping] = (),
) -> DataFrame:
    return build_leads(
        make_extract(spark, establishments, companies),
        table(spark, schemas.PARTNERS, partners),
        SCORING,
    )


def to_registry_bytes(
    schema: StructType, rows: Iterable[Mapping], line_end: str = "\n"
) -> bytes:
    """Serialize rows in the registry's file format: quoted, semicolon-delimited cp1252 CSV."""
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=";", quoting=csv.QUOTE_ALL, lineterminator=line_end
    )
    writer.writerows([row.get(name) for name in schema.names] for row in rows)
    return buffer.getvalue().encode("cp1252", "replace")


def make_zip(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, member in enumerate(members):
            archive.writestr(f"PART{index}", member)
    return buffer.getvalue()


def make_landed_file(
    path: str, content: bytes, advertised: int | None = None, day: int = 1
) -> dict:
    return {
        "file_path": path,
        "advertised_bytes": len(content) if advertised is None else advertised,
        "landed_at": datetime(2026, 1, day, tzinfo=UTC),
        "file_bytes": content,
    }


def make_landed_month(
    month: str,
    establishments: Sequence[Mapping],
    companies: Sequence[Mapping],
    partners: Sequence[Mapping] | None = None,
) -> list[dict]:
    """Build one landed archive per family, omitting the partners archive if ``partners`` is None."""
    families = [
        ("Estabelecimentos", schemas.ESTABLISHMENTS, establishments),
        ("Empresas", schemas.COMPANIES, companies),
        ("Socios", schemas.RAW_PARTNERS, partners),
    ]
    return [
        make_landed_file(
            f"{month}/{family}0.zip", make_zip(to_registry_bytes(schema, rows))
        )
        for family, schema, rows in families
        if rows is not None
    ]


@contextmanager
def stage_totals(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Sum task and shuffle write metrics over all stages run in the block. The yielded dict is populated on exit."""
    sc, totals = spark.sparkContext, {}
    tracker = sc.statusTracker()
    job_group = f"totals-{uuid.uuid4().hex}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, Spark evicts skipped stages from the status store before any that ran.
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    for metric in ("numCompleteTasks", "shuffleWriteBytes", "shuffleWriteRecords"):
        totals[metric] = sum(getattr(stage, metric)() for stage in stages)
