"""The warehouse catalog: three layers of tables whose contents change all at once.

Each layer is a namespace (``bronze``, ``silver``, ``gold``, plus ``audit``
for load records), optionally prefixed so several warehouses share one
catalog. A refresh writes new rows as a stored table of their own, a version.
The table's name is a view of its newest version. Readers see the old or the new
version, never a half-written one, and a failed write changes nothing.

``audit.table_versions`` records what each version consists of. Publishing is one
write to that record, also for several tables together; the views follow it. A job
that stops between the two is completed when the warehouse is next opened. Old
versions stay readable until :func:`remove_old_versions` drops them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strata.schemas import DECLARED, MAX_TEXT
from strata.session import run_clock, scratch_path

LAYERS = ("bronze", "silver", "gold", "audit")
VERSIONS_TABLE = "table_versions"
VERSIONS_TYPE = ("struct<layer: string, table_name: string, version: string, published_at: timestamp_ntz, row_count: bigint, "
                 "columns: array<string>, parts: array<struct<stored: string, holds: string>>>")


class Version(NamedTuple):
    """What a table held after one publication.

    ``parts`` are stored tables, each with the condition on the rows it holds ('' for
    all); a later part replaces the rows that earlier ones have under its condition.
    """

    layer: str
    table_name: str
    version: str
    published_at: _dt.datetime | None
    row_count: int
    columns: list[str]
    parts: list[tuple[str, str]]

    def query(self, namespace: str) -> str:
        """SQL for the rows of this version."""
        listed, selects = ", ".join(f"`{c}`" for c in self.columns), []
        for k, (stored, _) in enumerate(self.parts):
            replaced = [f"NOT coalesce({holds}, false)" for _, holds in self.parts[k + 1:]]
            selects.append(f"SELECT {listed} FROM {namespace}.{stored}" + " WHERE " * bool(replaced) + " AND ".join(replaced))
        return " UNION ALL ".join(selects)


class Warehouse:
    """Names and locations of a warehouse's layers in the session catalog."""

    def __init__(self, spark: SparkSession, prefix: str = "", location: str | None = None):
        self.spark = spark
        self.prefix = prefix
        self.location = location.rstrip("/") if location else None
        self._opened = False

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def init_layers(self, reset: bool = False, layers: tuple[str, ...] = LAYERS) -> None:
        """Create the layer namespaces that do not exist yet, and complete what a stopped job had published.

        ``reset`` first drops the bronze, silver and gold layers with every table
        in them. The records in ``audit`` stay.
        """
        if reset:
            for layer in LAYERS[:3]:
                self.spark.sql(f"DROP DATABASE IF EXISTS {self.namespace(layer)} CASCADE")
        for layer in layers:
            where = f" LOCATION '{self.location}/{layer}'" if self.location else ""
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)}{where}")
        if not self._opened:
            for version in newest_versions(self).values():
                show_version(self, version)
            self._opened = True

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))


def define_tables(wh: Warehouse, schemas: dict[tuple[str, str], StructType]) -> None:
    """Define those of several tables, given by layer and name, that do not exist yet, together."""
    version = uuid.uuid4().hex
    publish_versions(wh, [write_version(wh, *name, wh.spark.createDataFrame([], schema), version)
                          for name, schema in schemas.items() if not wh.exists(*name)])


def define_table(wh: Warehouse, layer: str, table: str, schema: StructType, reset: bool = False) -> None:
    """Define ``layer.table`` with a fixed schema, empty.

    An existing table is kept unless ``reset``, which publishes a new empty
    version under the name; like every refresh, earlier versions stay.
    """
    if reset or not wh.exists(layer, table):
        full_refresh(wh, layer, table, wh.spark.createDataFrame([], schema))


def as_declared(df: DataFrame, layer: str, table: str) -> DataFrame:
    """``df``, checked against the declared columns of ``layer.table``, where there are any.

    Other names, another order or other types raise a TypeError at once. Text longer
    than the raw and cleansed layers allow fails the write.
    """
    declared = DECLARED.get((layer, table))
    if declared is None:
        return df
    found, wanted = ([(f.name, f.dataType) for f in schema.fields] for schema in (df.schema, declared))
    if found != wanted:
        differing = [f"{n} {t.simpleString()}" for n, t in found if (n, t) not in wanted] or "their order"
        raise TypeError(f"{layer}.{table} is declared as {declared.simpleString()}; these columns differ: {differing}")
    if layer == "gold":
        return df

    def checked(name: str):
        message = F.lit(f"{layer}.{table}.{name} holds a text of over {MAX_TEXT} characters")
        return F.when(F.length(name) > MAX_TEXT, F.raise_error(message).cast("string")).otherwise(F.col(name)).alias(name)

    return df.select(*[checked(n) if isinstance(t, StringType) else n for n, t in wanted])


def full_refresh(wh: Warehouse, layer: str, table: str, df: DataFrame, version: str | None = None,
                 partition_by: tuple[str, ...] = (), gathered: bool = False) -> int:
    """Replace ``layer.table`` with ``df``; returns the rows written.

    The rows are stored first; only when that write succeeds is the name repointed. The
    row count is observed during the write, so it costs no second pass.

    ``partition_by`` stores the table in one folder per value of those
    columns, so readers filtering on them skip whole folders. The rows are
    rebalanced on those columns before the write: adaptive execution then
    splits a value holding a large share of the rows over several writers
    and merges small values, so each folder gets a few files of the
    advisory size instead of one file per write task. With ``gathered``, ``df``
    is balanced like that already and its rows stay where they are. The published
    name keeps the columns in the order of ``df``.
    """
    written_version = write_version(wh, layer, table, df, version or uuid.uuid4().hex, partition_by, gathered)
    publish_versions(wh, [written_version])
    return written_version.row_count


def write_version(wh: Warehouse, layer: str, table: str, df: DataFrame, version: str,
                  partition_by: tuple[str, ...] = (), gathered: bool = False) -> Version:
    """Store ``df`` as a version of ``layer.table`` that no reader sees yet."""
    stored = f"{table}__v{version}"
    obs = Observation(f"rows_{layer}_{table}_{version}")
    observed = as_declared(df, layer, table).observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by and not gathered:
        observed = observed.hint("rebalance", *partition_by)
    writer = observed.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(wh.name(layer, stored))
    return Version(layer, table, version, None, int(obs.get["rows"]), df.columns, [(stored, "")])


def write_slice(wh: Warehouse, layer: str, table: str, df: DataFrame, holds: str, version: str) -> Version:
    """Store ``df`` as the rows of ``layer.table`` under the condition ``holds``; no reader sees them yet.

    The other rows are not written again: the new version reads them where they are.
    A slice that was replaced before under the same condition is left out.
    """
    before = newest_versions(wh)[layer, table]
    misplaced = df.where(f"NOT coalesce({holds}, false)")
    if not misplaced.isEmpty():
        raise ValueError(f"rows for {layer}.{table} lie outside {holds}")
    written_part = write_version(wh, layer, table, df, version)
    parts = [p for p in before.parts if p[1] != holds] + [(written_part.parts[0][0], holds)]
    after = written_part._replace(columns=before.columns, parts=parts)
    return after._replace(row_count=wh.spark.sql(after.query(wh.namespace(layer))).count())


def publish_versions(wh: Warehouse, versions: list[Version]) -> None:
    """Make versions of one or more tables the ones that readers see, together."""
    if not versions:
        return
    now = run_clock()
    versions = [v._replace(published_at=now) for v in versions]
    rows = F.array(*[F.struct(
        *map(F.lit, v[:3]), F.lit(now), F.lit(v.row_count), F.lit(v.columns),
        F.array(*[F.struct(F.lit(stored), F.lit(holds)) for stored, holds in v.parts])) for v in versions])
    # One row makes them all, so they are written in one file or not at all.
    record = wh.spark.range(1, numPartitions=1).select(F.inline(rows.cast(f"array<{VERSIONS_TYPE}>")))
    record.write.format("parquet").mode("append").saveAsTable(wh.name("audit", VERSIONS_TABLE))
    for version in versions:
        show_version(wh, version)


def show_version(wh: Warehouse, version: Version) -> None:
    """Point the table's name at a version."""
    publish_view(wh.spark, wh.name(version.layer, version.table_name), version.query(wh.namespace(version.layer)))


def recorded_versions(wh: Warehouse) -> list[Version]:
    """Publications whose stored tables all still exist, oldest first; a restored version comes twice."""
    if not wh.exists("audit", VERSIONS_TABLE):
        return []
    stored = {(layer, t.tableName) for layer in LAYERS[:3] if wh.spark.catalog.databaseExists(wh.namespace(layer))
              for t in wh.spark.sql(f"SHOW TABLES IN {wh.namespace(layer)}").collect()}
    rows = wh.table("audit", VERSIONS_TABLE).orderBy("published_at").collect()
    versions = [Version(*r[:6], [tuple(p) for p in r.parts]) for r in rows]
    return [v for v in versions if all((v.layer, name.lower()) in stored for name, _ in v.parts)]


def newest_versions(wh: Warehouse) -> dict[tuple[str, str], Version]:
    """The published version of every table, by layer and name."""
    return {(v.layer, v.table_name): v for v in recorded_versions(wh)}


def kept_versions(wh: Warehouse, keep: int) -> list[Version]:
    """The newest ``keep`` versions of every table, each once."""
    found: dict[tuple[str, str], dict[str, Version]] = {}
    for v in reversed(recorded_versions(wh)):
        of_table = found.setdefault((v.layer, v.table_name), {})
        if len(of_table) < keep:
            of_table.setdefault(v.version, v)
    return [v for of_table in found.values() for v in of_table.values()]


def remove_old_versions(wh: Warehouse, keep: int, table: tuple[str, str] | None = None) -> list[Version]:
    """Drop all but the newest ``keep`` versions of every table, with their files; returns those that are left.

    ``table`` (layer and name) confines this to one table.

    The version that readers see is the newest and always stays. A stored table that a kept
    version still reads stays too. A second call finds nothing to drop.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    kept = [v for v in kept_versions(wh, keep) if table in (None, v[:2])]
    needed = {(v.layer, stored) for v in kept for stored, _ in v.parts}
    found = {(v.layer, stored) for v in recorded_versions(wh) if table in (None, v[:2]) for stored, _ in v.parts}
    for layer, stored in sorted(found - needed):
        wh.spark.sql(f"DROP TABLE IF EXISTS {wh.name(layer, stored)}")
    return kept


def run_warehouse(spark: SparkSession, purpose: str, layers: tuple[str, ...] = LAYERS) -> Warehouse:
    """A fresh warehouse in the shared checkpoint folder, for one run of a job."""
    wh = Warehouse(spark, "w" + uuid.uuid4().hex[:10] + "_", scratch_path(spark, purpose))
    wh.init_layers(layers=layers)
    return wh


def written(df: DataFrame, layer: str, table: str, wh: Warehouse | None = None) -> DataFrame:
    """Store ``df`` as ``layer.table`` and read the table back; in a warehouse of its own if none is given."""
    wh = wh or run_warehouse(df.sparkSession, table, (layer,))
    show_version(wh, write_version(wh, layer, table, df, uuid.uuid4().hex))
    return wh.table(layer, table)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a named view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
