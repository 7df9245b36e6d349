"""Data quality checks. Each check returns a table's violating rows and passes if there are none.

``check.offenders(df)`` returns the violations of one check. For a suite of checks, ``quality_report`` counts
the failures and ``list_failures`` lists them.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from milkshed.operators.groups import aggregate_small_groups
from milkshed.operators.joins import materialize_lookup, join_null_safe, union_by_name


@dataclass(frozen=True)
class RowCheck:
    """Flags rows that match a SQL condition. ``observed`` is a SQL expression for the numeric value being checked."""

    name: str
    condition: str
    observed: str = "NULL"

    def offenders(self, df: DataFrame) -> DataFrame:
        return df.filter(self.condition)


@dataclass(frozen=True)
class KeyCheck:
    """Flags duplicate keys that match ``condition``, reporting the ``row_count`` of each."""

    name: str
    keys: Sequence[str]
    condition: str = "true"
    observed = "row_count"

    def offenders(self, df: DataFrame) -> DataFrame:
        counts = (
            df.filter(self.condition)
            .groupBy(*self.keys)
            .agg(count("*").alias("row_count"))
        )
        return counts.filter("row_count > 1")


@dataclass(frozen=True)
class QueryCheck:
    """Flags the rows returned by a custom query. ``observed`` is a SQL expression for the value to report.

    By default each violation counts as one failure. If ``rows_by`` is set, each violation is a value of that
    column with its ``row_count``, and every input row with that value counts as a failure.
    """

    name: str
    offenders: Callable[[DataFrame], DataFrame]
    observed: str = "NULL"
    rows_by: str | None = None


Check = RowCheck | KeyCheck | QueryCheck

UNIQUE_KEY = "unique_key"


def check_not_null(column: str) -> RowCheck:
    """Flag rows where the column is null."""
    return RowCheck(f"not_null:{column}", f"`{column}` IS NULL")


def check_range(
    column: str, low: float, high: float, where: str = "true", name: str | None = None
) -> RowCheck:
    """Flag rows that match ``where`` and are out of range. Bounds are inclusive and nulls pass."""
    out_of_range = f"({where}) AND (`{column}` < {low} OR `{column}` > {high})"
    return RowCheck(name or f"range:{column}", out_of_range, observed=f"`{column}`")


def check_unique(column: str) -> KeyCheck:
    """Flag duplicate non-null values."""
    return KeyCheck(f"unique:{column}", [column], f"`{column}` IS NOT NULL")


def check_unique_key(*columns: str) -> KeyCheck:
    """Flag duplicate composite keys, treating nulls as equal."""
    return KeyCheck(UNIQUE_KEY, columns)


def check_accepted_values(
    column: str, values: Sequence, details: Sequence[str] = ()
) -> QueryCheck:
    """Flag each value not in ``values``, with its ``row_count`` and any SQL aggregates in ``details``. Nulls pass."""

    def find_violations(df: DataFrame) -> DataFrame:
        return _count_by(df.filter(~col(column).isin(*values)), column, details)

    return QueryCheck(
        f"accepted_values:{column}", find_violations, observed="row_count"
    )


def check_relationship(
    column: str,
    parent: DataFrame,
    parent_column: str | None = None,
    details: Sequence[str] = (),
) -> QueryCheck:
    """Flag each foreign key missing from ``parent_column``, with its ``row_count`` and ``details``. Nulls pass.

    Both sides are reduced to distinct keys before the anti join. Every orphaned row counts as a failure.
    """

    def find_violations(df: DataFrame) -> DataFrame:
        parent_keys = parent.selectExpr(
            f"`{parent_column or column}` AS `{column}`"
        ).distinct()
        return _count_by(df.filter(f"`{column}` IS NOT NULL"), column, details).join(
            parent_keys, column, "left_anti"
        )

    return QueryCheck(f"relationship:{column}", find_violations, rows_by=column)


def check_volume(
    expected: DataFrame, counts: DataFrame, keys: Sequence[str], cap: int
) -> DataFrame:
    """Return the ``expected`` rows with missing or excessive data, along with their counts and ``problem``.

    ``counts`` has one row per key and any number of count columns. ``problem`` is ``empty`` if all counts
    are 0 or the key is missing, and ``over_cap`` if any single count exceeds ``cap``.
    """
    count_columns = [name for name in counts.columns if name not in keys]
    joined = join_null_safe(expected, counts, keys, "left").fillna(0, count_columns)
    max_count = array_max(array(*count_columns))
    problem = when(max_count == 0, "empty").when(max_count > cap, "over_cap")
    return joined.withColumn("problem", problem).filter("problem IS NOT NULL")


def quality_report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: ``check_name``, ``failures`` and ``status`` (``pass`` or ``fail``).

    All row checks and the first key check share a single scan of the table.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    key_check = next((check for check in checks if isinstance(check, KeyCheck)), None)
    other_checks = [
        check
        for check in checks
        if not isinstance(check, RowCheck) and check is not key_check
    ]

    results = [_count_failures(df, check) for check in other_checks]
    if row_checks or key_check:
        results.insert(0, _count_in_one_scan(df, row_checks, key_check))
    return union_by_name(results).selectExpr(
        "check_name", "failures", "IF(failures > 0, 'fail', 'pass') AS status"
    )


def list_failures(
    df: DataFrame, checks: Sequence[Check], include_columns: Collection[str]
) -> DataFrame:
    """Return one row per failure counted by ``quality_report``, with its ``check_name`` and ``observed`` value.

    Any ``include_columns`` present in the violations are also returned. All row checks share a single scan.
    """

    def select_output(
        violations: DataFrame, *result_columns: str | Column
    ) -> DataFrame:
        return violations.select(
            *[name for name in violations.columns if name in include_columns],
            *result_columns,
        )

    def build_result_columns(check: Check) -> list[Column]:
        return [
            lit(check.name).alias("check_name"),
            F.expr(f"double({check.observed}) AS observed"),
        ]

    failures = []
    if row_checks := [check for check in checks if isinstance(check, RowCheck)]:
        invalid_df = df.filter(
            " OR ".join(f"({check.condition})" for check in row_checks)
        )
        failed_checks = array(
            *[
                when(F.expr(check.condition), struct(*build_result_columns(check)))
                for check in row_checks
            ]
        )
        failures.append(select_output(invalid_df, inline(array_compact(failed_checks))))
    for check in [check for check in checks if not isinstance(check, RowCheck)]:
        is_key_check = isinstance(check, KeyCheck)
        violations = (
            aggregate_small_groups(df, check.keys, check.offenders)
            if is_key_check
            else check.offenders(df)
        )
        if isinstance(check, QueryCheck) and check.rows_by:
            violations = df.join(
                materialize_lookup(violations.select(check.rows_by)),
                check.rows_by,
                "left_semi",
            )
        failures.append(select_output(violations, *build_result_columns(check)))
    return union_by_name(failures)


def _count_by(df: DataFrame, column: str, details: Sequence[str]) -> DataFrame:
    return df.groupBy(column).agg(*map(F.expr, ["count(*) AS row_count", *details]))


def _count_failures(df: DataFrame, check: Check) -> DataFrame:
    weight = "row_count" if isinstance(check, QueryCheck) and check.rows_by else "1"
    failures = check.offenders(df).selectExpr(
        f"coalesce(sum({weight}), 0L) AS failures"
    )
    return failures.withColumn("check_name", lit(check.name))


def _count_in_one_scan(
    df: DataFrame, row_checks: Sequence[RowCheck], key_check: KeyCheck | None
) -> DataFrame:
    count_exprs = [f"count_if({check.condition})" for check in row_checks]
    check_names = [check.name for check in row_checks]
    if key_check:
        per_key_aggs = [
            "count(*) AS _rows",
            *[f"{expr} AS _tally{index}" for index, expr in enumerate(count_exprs)],
        ]
        df = df.groupBy(*key_check.keys).agg(*map(F.expr, per_key_aggs))
        count_exprs = [
            f"coalesce(sum(_tally{index}), 0L)" for index in range(len(count_exprs))
        ]
        count_exprs.append(f"count_if(_rows > 1 AND {key_check.condition})")
        check_names.append(key_check.name)
    totals = df.selectExpr(f"array({', '.join(count_exprs)}) AS failures")
    named_totals = totals.withColumn("check_name", array(*map(lit, check_names)))
    return named_totals.selectExpr("inline(arrays_zip(check_name, failures))")
