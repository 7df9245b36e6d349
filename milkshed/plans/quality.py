"""The warehouse's 69 data quality checks: keys, units, ranges, referential integrity and three business rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from milkshed.operators.checks import (
    UNIQUE_KEY,
    Check,
    QueryCheck,
    RowCheck,
    check_accepted_values,
    check_not_null,
    check_range,
    check_relationship,
    check_unique,
    check_unique_key,
    list_failures,
    quality_report,
)
from milkshed.operators.filters import filter_scope
from milkshed.operators.reconcile import (
    COVERAGE_BAND,
    coverage_ratio,
    in_coverage_band,
    sum_components,
)
from milkshed.plans.relations import RELATIONS
from milkshed.schemas import PERIOD_COLUMN
from milkshed.series import ALL_SERIES, Series

# Plausible bounds for monthly pounds per cow, cows per herd, and the number of states that report monthly.
YIELD_BAND = (1200, 2600)
MAX_HERD_SIZE = 5000
PEER_COUNT_BAND = (20, 30)


def check_yield_band(band: tuple[float, float] = YIELD_BAND) -> RowCheck:
    """Flag monthly yields outside the plausible range, which indicate a parsing or unit error."""
    return check_range("milk_per_cow_lb", *band, name="yield_band")


def check_herd_size(max_size: float = MAX_HERD_SIZE) -> RowCheck:
    """Flag herd sizes that are non-positive or exceed ``max_size``, which indicate a join or unit error."""
    return RowCheck(
        "herd_size",
        f"cows_per_herd <= 0 OR cows_per_herd > {max_size}",
        observed="cows_per_herd",
    )


def check_reconciliation(band: tuple[float, float] = COVERAGE_BAND) -> QueryCheck:
    """Flag months whose state sum does not reconcile with the national total, indicating missing or duplicate states.

    Months missing either side are skipped. A total of zero always fails, with a null ratio.
    """

    def find_unreconciled_months(panel_df: DataFrame) -> DataFrame:
        production_col = "milk_production_lb"
        state_sum_col = "states_production_lb"
        total_col = "us_production_lb"
        state_sums_df = sum_components(
            panel_df, ["month_date"], production_col, state_sum_col
        )
        totals_df = filter_scope(panel_df, "total", production_col).selectExpr(
            "month_date", f"{production_col} AS {total_col}"
        )
        coverage_df = coverage_ratio(
            state_sums_df, totals_df, ["month_date"], state_sum_col, total_col
        )
        return coverage_df.filter(
            isnull("coverage_ratio") | ~in_coverage_band("coverage_ratio", band)
        )

    return QueryCheck(
        "reconciliation", find_unreconciled_months, observed="coverage_ratio"
    )


def _grain_checks(period_col: str, *not_null_cols: str) -> list[Check]:
    """Return checks that the state and period key is unique, and that it and ``not_null_cols`` are not null."""
    return [
        *map(check_not_null, ("state_alpha", period_col, *not_null_cols)),
        check_unique_key("state_alpha", period_col),
    ]


def _raw_checks() -> list[Check]:
    return [
        *map(check_not_null, ("year", "state_alpha")),
        check_unique_key("state_alpha", "year", PERIOD_COLUMN),
    ]


def _staging_checks(series: Series) -> list[Check]:
    period_col = "month_date" if series.is_monthly else "year"
    return [
        *_grain_checks(period_col, "is_us_total"),
        check_accepted_values("unit_desc", [series.unit]),
    ]


# Single-relation checks, keyed by relation name.
CHECKS: dict[str, list[Check]] = {
    **{series.raw_table: _raw_checks() for series in ALL_SERIES},
    **{series.staging_view: _staging_checks(series) for series in ALL_SERIES},
    "monthly_panel": [
        *_grain_checks("month_date", "is_us_total"),
        check_reconciliation(),
    ],
    "annual_panel": [
        *_grain_checks("year", "is_complete_year"),
        check_range("months_reported", 1, 12),
    ],
    "peer_benchmark": [
        *map(check_not_null, ("year", "mean_milk_per_cow_lb")),
        check_unique("year"),
        check_range("n_states", *PEER_COUNT_BAND),
    ],
    "herd_counts": _grain_checks("year"),
    "production_trends": [
        *_grain_checks("month_date", "is_us_total"),
        check_yield_band(),
    ],
    "productivity_ranking": [
        *_grain_checks("year", "annual_milk_per_cow_lb", "per_cow_zscore"),
        check_range("per_cow_percentile", 0, 1),
    ],
    "herd_consolidation": [
        *_grain_checks("year"),
        check_range("cows_per_herd", 0, MAX_HERD_SIZE),
        check_herd_size(),
    ],
}

# Maps each relation to its foreign key column and the parent relation that must contain every value.
FOREIGN_KEYS = {
    "monthly_panel": ("state_alpha", "stage_production"),
    "herd_counts": ("state_alpha", "stage_herds"),
    "production_trends": ("state_alpha", "monthly_panel"),
    "productivity_ranking": ("year", "peer_benchmark"),
}


def get_check_names(name: str) -> list[str]:
    """Return the names of the relation's checks."""
    return [check.name for check in CHECKS[name]] + (
        [f"relationship:{FOREIGN_KEYS[name][0]}"] if name in FOREIGN_KEYS else []
    )


def get_checks(
    name: str, relations: Mapping[str, DataFrame], check_name: str | None = None
) -> list[Check]:
    """Return a relation's checks, optionally filtered to ``check_name``. The parent is loaded only if needed."""
    checks = [check for check in CHECKS[name] if check_name in (None, check.name)]
    if name in FOREIGN_KEYS and check_name in (None, get_check_names(name)[-1]):
        column, parent = FOREIGN_KEYS[name]
        checks.append(check_relationship(column, relations[parent]))
    return checks


def check_relation(
    name: str, relations: Mapping[str, DataFrame], extra_checks: Sequence[Check] = ()
) -> DataFrame:
    """Run the named relation's checks and any ``extra_checks``, returning one result row per check."""
    report_df = quality_report(
        relations[name], [*get_checks(name, relations), *extra_checks]
    )
    return report_df.selectExpr(
        f"'{RELATIONS[name].layer}' AS layer", f"'{name}' AS relation", "*"
    )


def find_check_failures(
    name: str, relations: Mapping[str, DataFrame], check_name: str | None = None
) -> DataFrame:
    """Return one row per failure of the checks from ``get_checks``, with its state and period where available.

    ``label`` holds the invalid unit, or the period label of a duplicate key in a raw table.
    """
    column_types = {
        "state_alpha": "string",
        "year": "int",
        "month_date": "date",
        PERIOD_COLUMN: "string",
        "unit_desc": "string",
    }
    failures_df = list_failures(
        relations[name], get_checks(name, relations, check_name), column_types
    )
    missing_cols = {
        column: lit(None).cast(dtype)
        for column, dtype in column_types.items()
        if column not in failures_df.columns
    }
    return failures_df.withColumns(missing_cols).selectExpr(
        f"'{name}' AS relation",
        "check_name",
        "state_alpha",
        "coalesce(year(month_date), year) AS year",
        "month_date",
        f"""CASE check_name WHEN 'accepted_values:unit_desc' THEN unit_desc
            WHEN '{UNIQUE_KEY}' THEN {PERIOD_COLUMN} END AS label""",
        "observed",
    )
