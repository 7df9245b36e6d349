"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a single Parquet file or a directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from milkshed.schemas import INPUT_SCHEMAS, RAW_COLUMNS, RAW_TYPES
from milkshed.series import ALL_SERIES, Series
from milkshed.sources.folders import SharedPath


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its explicit schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_raw(
    spark: SparkSession, data_dir: str, selected_series: Iterable[Series] = ALL_SERIES
) -> dict[Series, DataFrame]:
    """Read the raw table of each selected series."""
    return {
        series: read_input(spark, data_dir, series.raw_table)
        for series in selected_series
    }


def read_verified_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw table and validate its nine columns and their types; an explicit schema would hide missing ones."""
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    schema_errors = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in RAW_TYPES.items()
        if actual_types.get(column) != expected_type
    ]
    if schema_errors:
        raise ValueError(f"{path} is not a raw table: {'; '.join(schema_errors)}")
    return df.selectExpr(*RAW_COLUMNS)


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    if not SharedPath(spark, input_path(data_dir, table_name)).exists():
        raise FileNotFoundError(f"there is no table {table_name} in {data_dir}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    # By default, Spark skips late-arriving files whose timestamp is over a week older than the newest file's.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    # Use a glob so that a single file also matches; a plain path would have to be a directory.
    return reader.parquet(input_path(data_dir, f"{{{table_name}}}"))


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``path`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{file_count}:{digest}"
