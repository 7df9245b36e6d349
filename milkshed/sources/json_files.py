"""Write, read and audit JSON Lines exports for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json
from pyspark.sql.types import NumericType, StructField

from milkshed.sources.folders import resolve_current_dir, overwrite_dir


def export_json(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with JSON Lines files, using ``yyyy-MM-dd`` dates and explicit nulls."""
    overwrite_dir(
        df.sparkSession, path, df.write.option("ignoreNullFields", False).json
    )


def scan_json(
    spark: SparkSession, path: str, schema: str, arrays: bool = False
) -> DataFrame:
    """Read a JSON export with the given schema. If ``arrays`` is true, each file is one JSON array of records."""
    return spark.read.schema(schema).json(
        _require_existing_path(spark, path), mode="FAILFAST", multiLine=arrays
    )


def audit_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back and profile each column: record count, explicit null count, minimum and maximum."""
    lines_df = spark.read.text(_require_existing_path(spark, path)).withColumnRenamed(
        "value", "line"
    )
    records_df = lines_df.withColumn(
        "record", from_json("line", schema, {"mode": "FAILFAST"})
    )
    summary_exprs = [
        _column_summary_sql(field) for field in records_df.schema["record"].dataType
    ]
    return records_df.selectExpr(
        f"array({', '.join(summary_exprs)}) AS columns"
    ).selectExpr("inline(columns)")


def _column_summary_sql(field: StructField) -> str:
    value_expr = f"record.`{field.name}`"
    numeric_expr, text_expr = (
        (value_expr, "NULL")
        if isinstance(field.dataType, NumericType)
        else ("NULL", value_expr)
    )
    # A missing key also parses as null, so check the raw line for an explicit null.
    return f"""struct(
        '{field.name}' AS column_name,
        count(*) AS records,
        count_if({value_expr} IS NULL AND contains(line, '"{field.name}":null')) AS explicit_nulls,
        double(min({numeric_expr})) AS min_number, double(max({numeric_expr})) AS max_number,
        string(min({text_expr})) AS min_text, string(max({text_expr})) AS max_text)"""


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not (resolved_path := resolve_current_dir(spark, path)):
        raise FileNotFoundError(f"there is no JSON export at {path}; export it first")
    return resolved_path
