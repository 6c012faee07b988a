"""Readers and writers for intermediate job outputs and sales team deliverables.

Writers require a new or empty folder and never delete data; see ``VersionedFolder``. Part files preserve row order.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from garimpo.errors import OutputExistsError
from garimpo.plans.scratch import observe_metrics
from garimpo.session import clone_session
from garimpo.sources import files

# Multiline CSV is not splittable, so keep each file small enough for a single task.
CSV_ROWS_PER_FILE = 250_000

_ROW_GROUPS_PER_FILE = 200
# File open cost for packing small files into partitions. Spark's 4 MiB default would fit only 32 files per task.
_SMALL_FILE_BYTES = 128 * 2**10
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it starts no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def _append_writer(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    if files.children(rows.sparkSession, path):
        raise OutputExistsError(
            f"{path} is not empty, and nothing is ever overwritten. Choose a new folder."
        )
    return rows.write.mode("append").partitionBy(*partition_by)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> None:
    """Write Parquet, using Snappy unless the options override ``compression``."""
    _append_writer(rows, path, partition_by).option("compression", "snappy").options(
        **options
    ).parquet(path)


def data_skipping_options(
    rows_per_group: int, bloom_filter_columns: Sequence[str] = ()
) -> dict[str, str]:
    """Return ``write_parquet`` options that speed up selective reads: small row groups and Bloom filters."""
    rows_per_file = rows_per_group * _ROW_GROUPS_PER_FILE
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        "maxRecordsPerFile": rows_per_file,
    }
    for column in bloom_filter_columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.expected.ndv#{column}"] = rows_per_group
    return {key: str(value) for key, value in options.items()}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, optional: bool = False
) -> DataFrame:
    """Read Parquet. If ``optional`` is set and the path does not exist, return an empty DataFrame."""
    if optional and not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def make_small_files_reader(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a ``read(path, schema, **options)`` function tuned for many small Parquet files across many folders.

    By default, Spark launches one listing task per folder and one scan task per few files, each adding driver overhead.
    This reader caps listing tasks at the core count and sizes scan tasks by bytes. The caller's session is unchanged.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(_SMALL_FILE_BYTES),
    }
    reader_session = clone_session(spark, settings)

    def read(path: str, schema: StructType, **options: bool) -> DataFrame:
        # The scan keeps its own session's settings, while the union belongs to the session of its first DataFrame.
        return create_empty_df(spark, schema).unionByName(
            reader_session.read.schema(schema).parquet(path, **options)
        )

    return read


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as an exact decimal string. Spark writes fifty million as ``5.0E7``, which CRM imports misread."""
    formatted = F.call_function("format_number", number, F.lit("0.0##########"))
    return F.when(F.abs(number) >= 1e7, formatted).otherwise(number.cast("string"))


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV with a header, without trimming. Nulls become empty fields and empty strings become ``""``."""
    formatted_df = rows.withColumns(
        {
            name: _format_plain_decimal(F.col(name))
            for name, dtype in rows.dtypes
            if dtype == "double"
        }
    )
    writer = _append_writer(formatted_df, path, partition_by).options(
        **_CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE
    )
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` losslessly, failing on a header mismatch or malformed rows.

    ``nullValue`` is a sentinel that never occurs in registry data, so quoted empty strings stay distinct from nulls.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, nullValue="\0", enforceSchema=False, mode="FAILFAST"
    )


def write_lines(rows: DataFrame, path: str) -> None:
    """Write a single string column as UTF-8, one value per line."""
    _append_writer(rows, path).text(path)


def write_counting(
    write: Callable[[DataFrame, str], None], rows: DataFrame, path: str
) -> int:
    """Call the given writer and return the number of rows written."""
    observed_df, observation = observe_metrics(rows, rows_written=F.count("*"))
    write(observed_df, path)
    return observation.get["rows_written"]
