"""Tables maintained from the stream of published and corrected cells. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    row_number,
    when,
)

from milkshed.functions.measures import safe_ratio
from milkshed.functions.parsing import (
    month_sql,
    month_start,
    parse_number,
    period_to_month,
)
from milkshed.operators.filters import filter_monthly_grain, flag_rollup_rows
from milkshed.operators.groups import Grouping
from milkshed.operators.joins import join_null_safe
from milkshed.operators.latest import latest_observation
from milkshed.operators.reconcile import in_coverage_band
from milkshed.operators.trends import rolling_sum, seasonal_change, with_trends
from milkshed.operators.upserts import append_new_rows
from milkshed.plans.quality import check_yield_band
from milkshed.plans.revisions import PRECEDENCE_COLUMNS, with_null_revision_columns
from milkshed.plans.staging import aggregate_monthly_values
from milkshed.schemas import CELL_KEY, PERIOD_COLUMN
from milkshed.series import PRODUCTION, YIELD, Series
from milkshed.sources.folders import materialize
from milkshed.sources.inputs import fingerprint_files, input_path, read_raw
from milkshed.sources.tables import Layout
from milkshed.sources.warehouse import Warehouse
from milkshed.streaming.batches import STREAMS_LAYER, IncrementalSummary, consume_stream

LATE_AFTER_HOURS = 24
_STATE_MONTH_KEY = ("state_alpha", "month_date")
_MONTH_PARTITION_EXPR = "year(month_date) * 100 + month(month_date)"
# Quarterly, annual and unrecognized periods all go to the year's month 0 partition.
_CELL_MONTH_PARTITION_EXPR = f"year * 100 + coalesce({month_sql(PERIOD_COLUMN)}, 0)"


def stream_current_cells(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the latest revision, parsed numeric value and revision count for each revised cell."""

    def extract_facts(batch: DataFrame) -> DataFrame:
        return batch.select(*CELL_KEY, *PRECEDENCE_COLUMNS, "value")

    def summarise(facts_df: DataFrame) -> DataFrame:
        latest_df = latest_observation(
            facts_df,
            CELL_KEY,
            [*PRECEDENCE_COLUMNS, "value"],
            [count("*").alias("revision_count")],
        )
        parsed_value = parse_number("value").alias("cell_value")
        return latest_df.select(
            *CELL_KEY,
            "revision_id",
            "load_time",
            "value",
            parsed_value,
            "revision_count",
        )

    summary = IncrementalSummary(
        "current_cells", CELL_KEY, extract_facts, summarise, _CELL_MONTH_PARTITION_EXPR
    )
    return summary.catch_up(Warehouse(spark, warehouse_dir), data_dir)


def stream_feed_health(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain counts of revisions, missing numeric values and late arrivals per series and publication date."""
    group_keys = ("series", "load_date")

    def extract_facts(batch: DataFrame) -> DataFrame:
        return batch.withColumn(
            "lacks_number", isnull(parse_number("value"))
        ).selectExpr(
            "revision_id",
            "series",
            "date(load_time) AS load_date",
            "lacks_number",
            f"received_at > load_time + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
            "received_at",
        )

    def summarise(facts_df: DataFrame) -> DataFrame:
        return facts_df.groupBy(*group_keys).agg(
            count("*").alias("revision_count"),
            count_if("lacks_number").alias("without_number"),
            count_if("is_late").alias("late_count"),
            F.max("received_at").alias("last_received_at"),
        )

    summary = IncrementalSummary(
        "feed_health",
        group_keys,
        extract_facts,
        summarise,
        "unix_date(load_date)",
        calendar_sized=True,
    )
    return summary.catch_up(Warehouse(spark, warehouse_dir), data_dir)


def stream_trailing_production(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain each state's latest month, trailing twelve-month production and year-over-year change."""
    trends = {
        "rolling_12m_production_lb": rolling_sum(PRODUCTION.measure),
        "production_yoy_pct": seasonal_change(PRODUCTION.measure, relative=True),
    }

    def summarise(facts_df: DataFrame) -> DataFrame:
        monthly_df = with_trends(
            _get_latest_production(facts_df),
            Grouping.bounded("state_alpha"),
            ["month_date"],
            trends,
        )
        return latest_observation(
            monthly_df, ["state_alpha"], ["month_date", PRODUCTION.measure, *trends]
        )

    def prune_obsolete_facts(facts_df: DataFrame) -> DataFrame:
        """Drop superseded facts and months beyond the lookback. This is safe because revisions never delete a month."""
        latest_df = latest_observation(
            facts_df, _STATE_MONTH_KEY, [*PRECEDENCE_COLUMNS, PRODUCTION.measure]
        )
        recency_rank = (
            row_number().over(
                Window.partitionBy("state_alpha").orderBy(desc("month_date"))
            )
            - 1
        )
        lookback = max(trend.lookback for trend in trends.values())
        return (
            latest_df.withColumn("age", recency_rank)
            .filter(f"age <= {lookback}")
            .drop("age")
        )

    summary = IncrementalSummary(
        "trailing_production",
        ["state_alpha"],
        _extract_production_facts,
        summarise,
        prune=prune_obsolete_facts,
    )
    return summary.catch_up(
        Warehouse(spark, warehouse_dir),
        data_dir,
        _read_production_snapshot(spark, data_dir),
    )


def stream_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each month's sum of states against the national total as ``pass``, ``fail`` or ``pending``."""

    def summarise(facts_df: DataFrame) -> DataFrame:
        state_production = expr("IF(is_us_total, NULL, milk_production_lb)")
        grouped_by_month = flag_rollup_rows(_get_latest_production(facts_df)).groupBy(
            "month_date"
        )
        totals_df = grouped_by_month.agg(
            count(state_production).alias("states_reporting"),
            F.sum(state_production).alias("states_production_lb"),
            expr("max(IF(is_us_total, milk_production_lb, NULL)) AS us_production_lb"),
        )
        ratio = safe_ratio("states_production_lb", "us_production_lb")
        status = when(
            expr("states_production_lb IS NULL OR us_production_lb IS NULL"), "pending"
        )
        status = status.when(in_coverage_band(ratio), "pass").otherwise("fail")
        return totals_df.withColumns({"coverage_ratio": ratio, "status": status})

    summary = IncrementalSummary(
        "reconciliation",
        ["month_date"],
        _extract_production_facts,
        summarise,
        _MONTH_PARTITION_EXPR,
        calendar_sized=True,
    )
    return summary.catch_up(
        Warehouse(spark, warehouse_dir),
        data_dir,
        _read_production_snapshot(spark, data_dir),
    )


def stream_yield_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append one alert for each incoming monthly yield outside the plausible range, with the snapshot value."""
    warehouse = Warehouse(spark, warehouse_dir)
    alerts_table, yields_table = (
        warehouse.table(STREAMS_LAYER, name)
        for name in ("yield_alerts", "stored_yields")
    )
    # Store the snapshot once, partitioned by year, so that a batch reads only the years it has alerts for.
    fingerprint = {
        "files": fingerprint_files(spark, input_path(data_dir, YIELD.raw_table))
    }
    if not yields_table.exists() or yields_table.version().built_from != fingerprint:
        yields_table.replace(
            aggregate_monthly_values(read_raw(spark, data_dir, [YIELD])),
            Layout("year(month_date)"),
            fingerprint,
        )

    def append_alerts(batch: DataFrame) -> None:
        outliers_df = check_yield_band().offenders(_extract_monthly_facts(batch, YIELD))
        stored_df = yields_table.read(yields_table.partitions_of(outliers_df))
        stored_df = stored_df.withColumnRenamed(YIELD.measure, "stored_milk_per_cow_lb")
        alerts_df = materialize(
            join_null_safe(outliers_df.distinct(), stored_df, _STATE_MONTH_KEY, "left")
        )
        append_new_rows(
            alerts_table,
            alerts_df,
            "revision_id",
            Layout("year(load_time) * 100 + month(load_time)"),
        )

    return consume_stream(
        warehouse, "yield_alerts", data_dir, "revisions", append_alerts
    )


def _extract_monthly_facts(batch: DataFrame, series: Series) -> DataFrame:
    monthly_df = filter_monthly_grain(batch.filter(col("series") == series.name))
    month_date = month_start("year", period_to_month(PERIOD_COLUMN)).alias("month_date")
    parsed_value = parse_number("value").alias(series.measure)
    return monthly_df.select(
        "revision_id", "state_alpha", month_date, "load_time", parsed_value
    )


def _extract_production_facts(batch: DataFrame) -> DataFrame:
    return _extract_monthly_facts(batch, PRODUCTION)


def _read_production_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the production snapshot as baseline facts that any revision supersedes."""
    return with_null_revision_columns(
        aggregate_monthly_values(read_raw(spark, data_dir, [PRODUCTION]))
    )


def _get_latest_production(facts_df: DataFrame) -> DataFrame:
    return latest_observation(
        facts_df, _STATE_MONTH_KEY, [*PRECEDENCE_COLUMNS, PRODUCTION.measure]
    ).drop(*PRECEDENCE_COLUMNS)
