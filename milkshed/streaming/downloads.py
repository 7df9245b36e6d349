"""Streaming ingestion of CSV downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from milkshed.functions.parsing import is_year_text
from milkshed.jobs.ingest import read_download_records
from milkshed.operators.joins import union_by_name
from milkshed.operators.upserts import append_new_rows
from milkshed.sources.tables import Layout
from milkshed.sources.warehouse import Warehouse
from milkshed.streaming.batches import STREAMS_LAYER, consume_stream

_FETCH_DATE_LAYOUT = Layout(
    "unix_date(date(fetched_at))", bookkeeping="fetched_at timestamp_ntz"
)


def stream_extract_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append records from new downloads, quarantine those with an invalid key, and return the file ledger.

    A valid record has a four-digit year and a state code. A file is added to the ledger only after its records
    are stored. Files with no records are also added.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    accepted_table, quarantine_table, ledger_table = (
        warehouse.table(STREAMS_LAYER, name)
        for name in ("accepted_records", "quarantined_records", "download_ledger")
    )

    def ingest_batch(files_df: DataFrame) -> None:
        file_cols = ("file_id", "series", "fetched_at")
        is_valid = is_year_text("year") & (col("state_alpha") != "")
        records_df = (
            read_download_records(files_df, "fetched_at")
            .withColumn("usable", is_valid)
            .persist()
        )
        try:
            valid_df = records_df.filter("usable").withColumn(
                "year", col("year").try_cast("int")
            )
            append_new_rows(
                accepted_table, valid_df.drop("usable"), "file_id", _FETCH_DATE_LAYOUT
            )
            append_new_rows(
                quarantine_table,
                records_df.filter("NOT usable").drop("usable"),
                "file_id",
                _FETCH_DATE_LAYOUT,
            )
            count_exprs = (
                "count(usable) AS records",
                "count_if(usable) AS accepted",
                "count_if(NOT usable) AS quarantined",
            )
            grouped_by_file = union_by_name(
                [files_df.select(*file_cols), records_df]
            ).groupBy(*file_cols)
            append_new_rows(
                ledger_table,
                grouped_by_file.agg(*map(expr, count_exprs)),
                "file_id",
                _FETCH_DATE_LAYOUT,
            )
        finally:
            records_df.unpersist()

    return consume_stream(
        warehouse, "download_ledger", data_dir, "extract_files", ingest_batch
    )
