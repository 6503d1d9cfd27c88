"""Stored tables: read, create and append with constraint checks.

A :class:`Warehouse` is a folder holding one Parquet table per name (a
catalog table can be used the same way through :func:`read_table` and
:func:`append` with ``catalog=True``). :func:`append` is the load's write:

1. the batch is bound by column name to the table spec (a column the target
   lacks fails);
2. it is staged once with a reliable ``checkpoint`` (under the shared
   checkpoint folder) so the checks and the write read the same rows without
   recomputing the cleaning plan;
3. row count, not-null, bound, primary-key and foreign-key checks run as one
   Spark job over the staged rows;
4. an empty batch writes nothing, with a warning; any violation raises
   :class:`LoadRejected` before anything is written, leaving the target as it was;
5. the rows are narrowed to the stored types and appended; a missing target
   is created with the stored types.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.operators.integrity import check_foreign_key, check_primary_key, row_checks
from tidyload.session import shared_dir
from tidyload.spec import TableSpec

log = logging.getLogger("tidyload")


class LoadRejected(RuntimeError):
    """A batch failed a constraint check; nothing was written."""

    def __init__(self, table: str, violations: list[tuple[str, int]]):
        self.table = table
        self.violations = violations
        detail = ", ".join(f"{c}={n}" for c, n in violations)
        super().__init__(f"load of {table} rejected: {detail}")


@dataclass
class AppendResult:
    table: str
    rows: int
    written: bool
    batch: DataFrame | None = None
    checks: list[tuple[str, int]] = field(default_factory=list)
    metrics: dict[str, int] = field(default_factory=dict)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Narrow to the stored types (amounts round to cents half away from zero)."""
    return df.select(*[F.col(c.name).cast(c.stored_type).alias(c.name) for c in spec.columns])


def bind_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns by name; extra or missing columns fail."""
    extra = [c for c in df.columns if c not in spec.column_names]
    if extra:
        raise ValueError(f"target {spec.name} has no column(s) {extra}")
    return df.select(*spec.column_names)


_VERSIONS = "table_versions"
_VERSION_SCHEMA = "name string, folder string, at bigint, part string"


class Warehouse:
    """A folder of Parquet tables, one sub-folder per table name.

    A table that :meth:`replace_parts` has written consists of several folders: one per part, and one
    (part ``""``) that takes the rows appended since.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._current: dict[str, dict[str, str]] = {}
        if self.exists(_VERSIONS):
            for row in spark.read.schema(_VERSION_SCHEMA).parquet(self.path(_VERSIONS)).orderBy("at").collect():
                self._note(row.name, row.folder, row.part)

    def _note(self, name: str, folder: str | None, part: str | None) -> None:
        """Take over one record: a whole new table without a part, else a part, which is gone without a folder."""
        if part is None:
            self._current[name] = {"": folder}
        elif folder is None:
            self._current.setdefault(name, {}).pop(part, None)
        else:
            self._current.setdefault(name, {})[part] = folder

    @classmethod
    def create(cls, spark: SparkSession, root: str, specs: dict[str, TableSpec]) -> "Warehouse":
        """A new warehouse at a not yet existing ``root``, with an empty table per spec."""
        wh = cls(spark, root)
        for name, spec in specs.items():
            wh.write(name, spark.createDataFrame([], spec.stored_schema()), "overwrite")
        return wh

    def parts(self, name: str) -> dict[str, str]:
        """The folder of each part of a table; one that was never split has only part ``""``."""
        return {part: f"{self.root}/{folder}" for part, folder in self._current.get(name, {"": name}).items()}

    def path(self, name: str) -> str:
        """The folder that appended rows go to."""
        return self.parts(name)[""]

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return False
            raise  # a table that cannot be read is not an empty one

    def read(self, name: str, spec: TableSpec | None = None, parts: set[str] | None = None) -> DataFrame:
        """The table's rows, or those of some ``parts``; an absent table reads as empty when its spec is given."""
        folders = [folder for part, folder in self.parts(name).items() if parts is None or part in parts]
        if spec is not None:
            if not folders or not self.exists(name):
                return self.spark.createDataFrame([], spec.stored_schema())
            return self.spark.read.schema(spec.stored_schema()).parquet(*folders)
        return self.spark.read.parquet(*folders)

    def write(self, name: str, df: DataFrame, mode: str = "append") -> None:
        if mode == "overwrite" and len(self.parts(name)) > 1:
            self.replace(name, df)
        else:
            df.write.mode(mode).parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Write a new version of one table and make it the current one (see :meth:`replace_all`)."""
        self.replace_all({name: df})

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Write new versions of several tables beside the stored ones, then make all of them current at once.

        Until the single record of the switch is written, the old versions are read, so a stop at any
        point leaves whole tables that belong together. Old versions stay on disk.
        """
        folders = {name: f"{name}-{uuid.uuid4().hex[:12]}" for name in tables}
        for name, df in tables.items():
            df.write.parquet(f"{self.root}/{folders[name]}")
        self._switch([(name, folder, None) for name, folder in folders.items()])

    def replace_parts(self, name: str, df: DataFrame, part: str, parts: set[str]) -> None:
        """Replace ``parts`` of a table, and all rows appended since the last time, by the rows of ``df``.

        Column ``part`` of ``df`` names the part of each row and is not stored; its values are among
        ``parts``, fit for folder names and never empty. Other parts are not touched. As with
        :meth:`replace_all`, one record makes the new parts current together.
        """
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        df.hint("rebalance", part).write.partitionBy(part).parquet(f"{self.root}/{folder}")
        df.drop(part).limit(0).write.parquet(f"{self.root}/{folder}-new")
        filled = {r[0] for r in df.select(part).distinct().collect()}
        self._switch([(name, f"{folder}-new", ""),
                      *[(name, f"{folder}/{part}={p}" if p in filled else None, p) for p in sorted(parts)]])

    def _switch(self, records: list[tuple[str, str | None, str | None]]) -> None:
        at = time.time_ns()
        self.write(_VERSIONS, self.spark.createDataFrame([(n, f, at, p) for n, f, p in records], _VERSION_SCHEMA).coalesce(1))
        for record in records:
            self._note(*record)


def read_table(spark: SparkSession, target: str, columns: list[str] | None = None,
               catalog: bool = False) -> DataFrame:
    """Read a stored table (a Parquet folder, or a catalog table with ``catalog=True``)."""
    df = spark.table(target) if catalog else spark.read.parquet(target)
    return df.select(*columns) if columns else df


def create_tables(spark: SparkSession, database: str, specs: list[TableSpec],
                  location: str | None = None) -> list[str]:
    """Create a catalog database and one Parquet table per spec (skipping existing ones)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    names = []
    for spec in specs:
        name = f"`{database}`.`{spec.name}`"
        spark.sql(spec.ddl(name))
        names.append(name)
    return names


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame under the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_checks(batch: DataFrame, spec: TableSpec, existing: DataFrame | None = None,
               parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """All constraint checks of a batch as (table_name, constraint_name, violations) rows.

    Includes a ``__rows`` row with the batch's row count. Row-at-a-time checks
    share one aggregate pass; the key checks add one grouping and, with
    ``existing`` or ``parents``, one semi or anti join each.
    """
    out = row_checks(batch, spec).unionByName(check_primary_key(batch, spec, existing))
    if parents is not None and spec.foreign_keys:
        out = out.unionByName(check_foreign_key(batch, spec, parents))
    return out


def append(batch: DataFrame, warehouse: Warehouse, spec: TableSpec, *,
           check_existing: bool = True, parents: dict[str, DataFrame] | None = None,
           table: str | None = None, count_also: dict[str, DataFrame] | None = None) -> AppendResult:
    """Validate a cleaned batch and append it to ``warehouse/<table>`` (see module doc).

    ``count_also`` names other frames (earlier stages of the batch) whose row
    counts are computed in the same Spark job as the checks and returned in
    ``metrics``.
    """
    name = table or spec.name
    staged = stage(bind_columns(batch, spec))
    existing = warehouse.read(name, spec) if check_existing else None
    checks = run_checks(staged, spec, existing, parents)
    for label, df in (count_also or {}).items():
        checks = checks.unionByName(df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(spec.name).alias("table_name"), F.lit(f"__count_{label}").alias("constraint_name"), "violations"))
    results = [(r.constraint_name, int(r.violations)) for r in checks.collect()]
    rows = dict(results).pop("__rows")
    metrics = {c[len("__count_"):]: n for c, n in results if c.startswith("__count_")}
    found = [(c, n) for c, n in results if not c.startswith("__")]
    if rows == 0:
        log.warning("%s: empty batch, nothing written", name)
        return AppendResult(name, 0, False, conform(staged, spec), found, metrics)
    bad = [(c, n) for c, n in found if n > 0]
    if bad:
        raise LoadRejected(name, bad)
    stored = conform(staged, spec)
    warehouse.write(name, stored, "append")
    return AppendResult(name, rows, True, stored, found, metrics)


def append_catalog(batch: DataFrame, table: str, spec: TableSpec, *,
                   parents: dict[str, DataFrame] | None = None) -> AppendResult:
    """As :func:`append`, for a catalog table (created with the stored types if absent)."""
    spark = batch.sparkSession
    staged = stage(bind_columns(batch, spec))
    existing = spark.table(table).select(*spec.primary_key) if spark.catalog.tableExists(table) else None
    checks = run_checks(staged, spec, existing, parents)
    results = [(r.constraint_name, int(r.violations)) for r in checks.collect()]
    rows = dict(results).pop("__rows")
    results = [(c, n) for c, n in results if c != "__rows"]
    if rows == 0:
        log.warning("%s: empty batch, nothing written", table)
        return AppendResult(table, 0, False, conform(staged, spec), results)
    bad = [(c, n) for c, n in results if n > 0]
    if bad:
        raise LoadRejected(table, bad)
    stored = conform(staged, spec)
    stored.write.mode("append").format("parquet").saveAsTable(table)
    return AppendResult(table, rows, True, stored, results)
