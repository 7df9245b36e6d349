"""A file-based warehouse of tables and views, laid out as ``<root>/<layer>/<name>``."""

import re
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from milkshed.sources.folders import create_scratch_path
from milkshed.sources.tables import Layout, VersionedTable

DEFAULT_LAYER = "main"

_STRING_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
)
_QUALIFIED_NAME_PATTERN = re.compile(
    rf"{_STRING_OR_COMMENT_PATTERN}|(?<![\w.`])(`?)(?P<layer>[a-z]\w*)\1\s*\.\s*(`?)(?P<name>[a-z]\w*)\3",
    re.DOTALL | re.IGNORECASE,
)
_GLOBAL_VIEWS_LOCK = Lock()


@dataclass(frozen=True)
class View:
    """A filter and projection over a single source, defined as SQL strings so that it can be serialized."""

    columns: Sequence[str]
    condition: str = "true"

    def __call__(self, source: DataFrame) -> DataFrame:
        return source.filter(self.condition).selectExpr(*self.columns)


@dataclass(frozen=True)
class TableSource:
    """A table or view in the same warehouse, resolved to its latest version at read time."""

    layer: str | None
    name: str


@dataclass(frozen=True)
class FileSource:
    """External Parquet files, referenced by their full path."""

    path: str
    schema: str


class Warehouse:
    """A warehouse stored at ``root``, or in a new scratch directory if ``root`` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or create_scratch_path(spark, "warehouse")

    def table(self, layer: str | None, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{layer or DEFAULT_LAYER}/{name}"
        )

    def scan_table(self, layer: str | None, name: str) -> DataFrame:
        """Read a published table or view. Raises ``FileNotFoundError`` if it has no committed version."""
        table = self.table(layer, name)
        if not (view := table.version().view):
            return table.read()
        source_cls = FileSource if "path" in view["source"] else TableSource
        return View(view["columns"], view["condition"])(
            self._open(source_cls(**view["source"]))
        )

    def publish_table(
        self,
        df: DataFrame,
        layer: str | None,
        name: str,
        built_from: Mapping[str, str] | None = None,
        layout: Layout = Layout(),
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        return self.table(layer, name).replace(df, layout, built_from)

    def publish_view(
        self,
        view: View,
        source: TableSource | FileSource,
        layer: str | None,
        name: str,
        built_from: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Persist a view definition so that any session can read it, and return the view's rows."""
        df = view(self._open(source))
        self.table(layer, name).declare_view(
            df.schema, asdict(view) | {"source": asdict(source)}, built_from
        )
        return df

    def sql(self, query: str, layers: Mapping[str, str] | None = None) -> DataFrame:
        """Run a Spark SQL query that references relations as ``layer.name``. Only referenced relations must exist.

        ``layers`` maps expected relation names to their layers. These may also be referenced unqualified, and a
        qualified reference to one raises ``FileNotFoundError`` if it has no committed version. Anything but a
        read-only query is a syntax error. Temporary views are dropped afterwards, so warehouses cannot collide.
        """
        layers, qualified_refs, database = (
            layers or {},
            {},
            self.spark.conf.get("spark.sql.globalTempDatabase"),
        )

        def rewrite_reference(match: re.Match) -> str:
            layer, name = (
                match[group] and match[group].lower() for group in ("layer", "name")
            )
            if not layer or not (
                layers.get(name) == layer or self.table(layer, name).exists()
            ):
                return match[0]
            if qualified_refs.setdefault(name, layer) != layer:
                raise ValueError(
                    f"one query cannot read both {qualified_refs[name]}.{name} and {layer}.{name}"
                )
            return f"{database}.{name}"

        rewritten_query = (
            _QUALIFIED_NAME_PATTERN.sub(rewrite_reference, query)
            .strip()
            .removesuffix(";")
        )
        tokens = set(
            re.findall(
                r"(?<![\w.])\w+", _QUALIFIED_NAME_PATTERN.sub(" ", query).lower()
            )
        )
        unqualified_refs = {
            name: layer
            for name, layer in layers.items()
            if name in tokens and self.table(layer, name).exists()
        }
        ctes = ", ".join(
            f"{name} AS (TABLE {database}.{name})" for name in unqualified_refs
        )
        # Spark resolves names eagerly, so the temp views are needed only until the query is analysed.
        with _GLOBAL_VIEWS_LOCK, ExitStack() as stack:
            for name, layer in (unqualified_refs | qualified_refs).items():
                self.scan_table(layer, name).createGlobalTempView(name)
                stack.callback(self.spark.catalog.dropGlobalTempView, name)
            return self.spark.sql(f"{ctes and 'WITH'} {ctes} (\n{rewritten_query}\n)")

    def _open(self, source: TableSource | FileSource) -> DataFrame:
        if isinstance(source, FileSource):
            return self.spark.read.schema(source.schema).parquet(source.path)
        return self.scan_table(source.layer, source.name)
