"""Data catalog with the profile, lineage and quality checks of each warehouse column."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from milkshed.plans.quality import get_check_names
from milkshed.plans.relations import RELATIONS, downstream


def describe_relation(name: str, df: DataFrame) -> DataFrame:
    """Profile a relation in a single scan, returning one row per column. Distinct counts are skipped for doubles."""
    relation = RELATIONS[name]

    def build_profile_sql(column: str, data_type: str) -> str:
        checks_sql = _string_array_sql(
            check
            for check in get_check_names(name)
            if check.partition(":")[2] == column
        )
        distinct_count_sql = (
            "bigint(NULL)" if data_type == "double" else f"count(DISTINCT `{column}`)"
        )
        return f"""struct('{column}' AS column_name, '{data_type}' AS data_type, {checks_sql} AS checks, count(*) AS row_count,
            count_if(`{column}` IS NULL) AS null_count, {distinct_count_sql} AS distinct_count)"""

    profiles_df = df.selectExpr(
        f"array({', '.join(build_profile_sql(*field) for field in df.dtypes)}) AS entries"
    )
    return profiles_df.selectExpr("inline(entries)").selectExpr(
        f"'{relation.layer}' AS layer",
        f"'{name}' AS relation",
        "column_name",
        "data_type",
        f"{_string_array_sql(relation.inputs)} AS reads",
        f"{_string_array_sql(downstream(name))} AS feeds",
        *("checks", "row_count", "null_count", "distinct_count"),
    )


def _string_array_sql(names: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(repr, sorted(set(names))))}) AS array<string>)"
