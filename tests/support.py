"""Test helpers for comparing results and building small input datasets."""

import io
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import asdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milkshed.schemas import INPUT_SCHEMAS, RAW_SCHEMA
from milkshed.series import MONTHS, SURVEY_PROGRAMME, Series

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving their order and optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Doubles are compared with a tolerance."""
    actual, expected = (
        collect_rows(side) if isinstance(side, DataFrame) else list(side)
        for side in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    doubles = [value for value in row if isinstance(value, float)]
    return exact, [float(f"{value:.10g}") for value in doubles], doubles


def _is_close(mine: object, theirs: object) -> bool:
    if isinstance(mine, float) and isinstance(theirs, float | int):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return mine == theirs


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on the DataFrame, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty task in the final stage, in descending order."""
    return sorted(
        Counter(collect_rows(df.selectExpr("spark_partition_id()"))).values(),
        reverse=True,
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if files := [path] if path.is_file() else list(path.glob("*.parquet")):
            connection.read_parquet(list(map(str, files))).create_view(name)
    return connection.sql(sql)


def read_input_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the result has the same columns, types and rows as the reference SQL query."""
    expected = run_sql(data_dir, sql)
    assert result.dtypes == [
        (name, _SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(result, expected.fetchall())


def _to_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_input(
    data_dir: Path, name: str, rows: Iterable[Mapping], part: str = "part-0"
) -> None:
    """Add one Parquet file to an input table atomically, so a running stream never sees a partial file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, INPUT_SCHEMAS[name]), table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{part}.parquet")


def make_raw_row(
    state: str, year: int, period: str | None, value: object, **others: object
) -> dict:
    text = None if value is None else str(value)
    return {
        "state_alpha": state,
        "year": year,
        "reference_period_desc": period,
        "value": text,
        **others,
    }


def make_monthly_rows(
    state: str, first_year: int, values: Iterable[object], **others: object
) -> list[dict]:
    """Build raw rows for consecutive months starting in January of ``first_year``. An ellipsis skips that month."""
    return [
        make_raw_row(
            state, first_year + index // 12, MONTHS[index % 12], value, **others
        )
        for index, value in enumerate(values)
        if value is not ...
    ]


def make_observation(
    series: Series, state: str, year: int, period: str, **others: object
) -> dict:
    """Build a state-level row of the bulk source for the given dairy series."""
    row = make_raw_row(
        state,
        year,
        period,
        "1,000",
        source_desc=SURVEY_PROGRAMME,
        agg_level_desc="STATE",
    )
    return asdict(series) | row | others


def make_raw_df(spark: SparkSession, *row_groups: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, [row for group in row_groups for row in group], RAW_SCHEMA)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
