"""Definitions of the warehouse's fifteen relations: their layers, dependencies and build functions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from milkshed.operators.groups import Groups
from milkshed.plans import condensed, intermediate, marts
from milkshed.plans.staging import staging_view
from milkshed.series import ALL_SERIES, MONTHLY_SERIES, Series
from milkshed.sources.folders import materialize
from milkshed.sources.tables import Layout

RAW = "raw"
STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"

# Revisions mostly affect recent years, so the tables that receive them are partitioned by year. Raw rows
# also record their source revision.
YEAR_LAYOUT = Layout("year")
RAW_LAYOUT = Layout("year", bookkeeping="load_time timestamp_ntz, revision_id bigint")


@dataclass(frozen=True)
class Relation:
    """A warehouse table or view.

    ``build`` takes the relations named in ``inputs``, and is a ``View`` in the staging layer.
    Raw tables have no ``inputs`` or ``build``.
    """

    name: str
    layer: str
    inputs: tuple[str, ...] = ()
    build: Callable[..., DataFrame] | None = None
    layout: Layout = Layout()

    @property
    def stored_as(self) -> str:
        return "view" if self.layer == STAGING else "table"


_MONTHLY_VIEWS = tuple(series.staging_view for series in MONTHLY_SERIES)

# Relations within a step depend only on earlier steps, so they can be built in parallel.
BUILD_STEPS = (
    [Relation(series.raw_table, RAW, layout=RAW_LAYOUT) for series in ALL_SERIES],
    [
        Relation(
            series.staging_view, STAGING, (series.raw_table,), staging_view(series)
        )
        for series in ALL_SERIES
    ],
    [
        Relation(
            "monthly_panel", INTERMEDIATE, _MONTHLY_VIEWS, intermediate.monthly_panel
        )
    ],
    [
        Relation(
            "annual_panel", INTERMEDIATE, ("monthly_panel",), intermediate.annual_panel
        ),
        Relation(
            "production_trends",
            MARTS,
            ("monthly_panel",),
            marts.production_trends,
            YEAR_LAYOUT,
        ),
    ],
    [
        Relation(
            "peer_benchmark",
            INTERMEDIATE,
            ("annual_panel",),
            intermediate.peer_benchmark,
        ),
        Relation(
            "herd_counts",
            INTERMEDIATE,
            ("stage_herds", "annual_panel"),
            intermediate.herd_counts,
        ),
    ],
    [
        Relation(
            "productivity_ranking",
            MARTS,
            ("annual_panel", "peer_benchmark"),
            marts.productivity_ranking,
        ),
        Relation(
            "herd_consolidation", MARTS, ("herd_counts",), marts.herd_consolidation
        ),
    ],
)
RAW_SERIES = {series.raw_table: series for series in ALL_SERIES}
RELATIONS = {relation.name: relation for step in BUILD_STEPS for relation in step}


def get_relation_names(layer: str) -> list[str]:
    return [name for name, relation in RELATIONS.items() if relation.layer == layer]


def downstream(name: str) -> set[str]:
    """Return all relations that depend on the named one, directly or transitively."""
    dependents = [
        dependent
        for dependent, relation in RELATIONS.items()
        if name in relation.inputs
    ]
    return set(dependents).union(*map(downstream, dependents))


class LazyRelations(dict[str, DataFrame]):
    """A mapping of relation names to DataFrames, built lazily on first access without a warehouse.

    ``load_raw_table`` returns a series' raw table. Relations in ``shared`` are materialized because
    downstream plans read them more than once. Unless the monthly panel is shared, its two dependents
    use equivalent, optimized plans built directly from the staging views.
    """

    def __init__(
        self,
        load_raw_table: Callable[[Series], DataFrame],
        shared: Collection[str] = ("annual_panel",),
    ):
        super().__init__()
        self._raw_table = load_raw_table
        self._shared = shared

    def __missing__(self, name: str) -> DataFrame:
        relation = RELATIONS[name]
        if relation.layer == RAW:
            df = self._raw_table(RAW_SERIES[name])
        elif name == "annual_panel" and "monthly_panel" not in self._shared:
            df = condensed.build_annual_panel_from_condensed(self.condensed_panel())
        elif name == "production_trends" and "monthly_panel" not in self._shared:
            df = self._trends_in_one_shuffle()
        else:
            df = relation.build(*[self[source] for source in relation.inputs])
        self[name] = materialize(df) if name in self._shared else df
        return self[name]

    def condensed_panel(self) -> DataFrame:
        return condensed.condensed_panel(*[self[view] for view in _MONTHLY_VIEWS])

    def _trends_in_one_shuffle(self) -> DataFrame:
        """Build production trends, reusing the panel's state partitioning to avoid another skew check and shuffle."""

        def build_trends(
            input_dfs: Sequence[DataFrame], state_groups: Groups
        ) -> DataFrame:
            return marts.production_trends(
                intermediate.monthly_panel(*input_dfs, state_groups), state_groups
            )

        staging_dfs = [self[view] for view in _MONTHLY_VIEWS]
        return intermediate.find_skewed_states(*staging_dfs).apply_jointly(
            staging_dfs, build_trends
        )
