"""Read and write CSV files with headers: typed snapshots with a fixed schema, and extracts with varying layouts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    nullifzero,
    octet_length,
    regexp_extract_all,
    replace,
    reverse,
    size,
    startswith,
    substr,
    transform,
    when,
)

from milkshed.sources.folders import resolve_current_dir, overwrite_dir

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Records from files above this size are repartitioned before their fields are parsed.
LARGE_FILE_BYTES = 4 * 2**20
# Snapshot files above this size justify an extra scan to check whether they are splittable.
LARGE_SNAPSHOT_BYTES = 128 * 2**20


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory at ``path`` with CSV files that include a header."""
    overwrite_dir(
        df.sparkSession, path, df.write.options(**_CSV_OPTIONS, quoteAll=True).csv
    )


def write_sorted_csv(df: DataFrame, path: str, sort_columns: Sequence[str]) -> None:
    """Write CSV files whose rows are globally sorted when read in file name order."""
    write_csv(df.orderBy(*sort_columns), path)


def scan_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header using an explicit schema. Empty strings are read as null.

    The read fails on a header that does not match the schema or a field that does not fit its type, where
    Spark's defaults would misalign columns or insert nulls. Large files are split across tasks unless a quoted
    field contains a line break, which makes record boundaries impossible to find from the middle of a file.
    """
    if not (resolved_path := resolve_current_dir(spark, path)):
        raise FileNotFoundError(f"there is no CSV snapshot at {path}")
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=not _should_split(spark, resolved_path)
    )
    return reader.options(enforceSchema=False, mode="FAILFAST").csv(resolved_path)


def _should_split(spark: SparkSession, path: str) -> bool:
    if (
        spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > LARGE_SNAPSHOT_BYTES)
        .isEmpty()
    ):
        return False
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def scan_extracts(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Read downloaded files and parse them with ``parse_extracts``, keeping each record's ``file_path``."""
    files_df = spark.read.text(list(paths), wholetext=True).selectExpr(
        "_metadata.file_path", "value AS body"
    )
    return parse_extracts(files_df, columns, aliases)


def parse_extracts(
    files_df: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, Sequence[str]],
    body_column: str = "body",
) -> DataFrame:
    """Parse the whole CSV files in ``body_column`` into one row per data record, passing other columns through.

    Spark's CSV reader applies one schema to all files by position. Here columns are resolved from each file's
    header, so mixed layouts are parsed in one pass. Each column is read from the first of its ``aliases`` in the
    header, and is an empty string if missing from the header or from a short record. Empty lines are skipped.
    """
    passthrough_columns = [name for name in files_df.columns if name != body_column]
    column_indices = array(
        *[_find_header_index(aliases.get(name, [name])) for name in columns]
    )
    records_df = _repartition_records(files_df, body_column, column_indices).withColumn(
        "_fields", _split_fields(col("_record"))
    )
    parsed_df = records_df.withColumns(
        {
            name: expr(f"coalesce(get(_fields, _places[{index}]), '')")
            for index, name in enumerate(columns)
        }
    )
    return parsed_df.select(
        *passthrough_columns, *[_unquote(col(name)).alias(name) for name in columns]
    )


def _repartition_records(
    files_df: DataFrame, body_column: str, column_indices: Column
) -> DataFrame:
    """Apply ``_explode_records``, repartitioning so that parsing uses all cores."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    is_large = octet_length(body_column) > LARGE_FILE_BYTES
    small_files = files_df.filter(~is_large)
    large_files = files_df.filter(is_large)
    # CSV compresses well, so an input that is expensive to parse can still have fewer splits than there are cores.
    if small_files.rdd.getNumPartitions() < parallelism:
        small_files = small_files.repartition(parallelism)
    return _explode_records(small_files, body_column, column_indices).union(
        _explode_records(large_files, body_column, column_indices).repartition(
            parallelism
        )
    )


def _explode_records(
    files_df: DataFrame, body_column: str, column_indices: Column
) -> DataFrame:
    """Explode each file into one row per data ``_record``, with the requested columns' indices in ``_places``."""
    split_df = files_df.withColumn(
        "_records", regexp_extract_all(body_column, lit(_RECORD_PATTERN), 0)
    )
    with_header_df = split_df.withColumn(
        "_header", transform(_split_fields(get("_records", 0)), _unquote)
    )
    records_df = with_header_df.withColumn("_places", column_indices).selectExpr(
        "*", "posexplode_outer(_records) AS (_line, _record)"
    )
    return records_df.filter("_line > 0").drop(
        body_column, "_records", "_header", "_line"
    )


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)


def _unquote(text: Column) -> Column:
    inner = substr(text, lit(2), length(text) - 2)
    return when(
        startswith(text, lit('"')), replace(inner, lit('""'), lit('"'))
    ).otherwise(text)


def _find_header_index(aliases: Sequence[str]) -> Column:
    """Return the header index of the first matching alias, using the last occurrence if it is duplicated."""
    reversed_header = reverse("_header")
    position_from_end = coalesce(
        *[nullifzero(array_position(reversed_header, name)) for name in aliases]
    )
    return (size("_header") - position_from_end).cast("int")
