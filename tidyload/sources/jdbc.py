"""Relational targets over JDBC: batched appends and partitioned reads.

Appends go through the same checks as Parquet targets (see
:func:`tidyload.sources.tables.append`): the batch is staged, checked and
only then written. Spark's JDBC writer inserts each partition in its own
transaction, in batches of ``batch_size`` rows, so ``num_partitions`` caps
the number of open connections; a crash during the write can leave some
partitions committed, which a relational target's primary key then rejects
on the retry.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidyload.sources.tables import LoadRejected, conform, run_checks, stage
from tidyload.spec import TableSpec


@dataclass
class JdbcTarget:
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


def read_jdbc(spark: SparkSession, target: JdbcTarget, columns: list[str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8) -> DataFrame:
    """Read a table (or chosen columns) in parallel slices of ``partition_column``."""
    query = f"(SELECT {', '.join(columns)} FROM {target.table}) t" if columns else target.table
    r = spark.read.format("jdbc").option("url", target.url).option("dbtable", query)
    for k, v in target.properties.items():
        r = r.option(k, v)
    if partition_column is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", num_partitions))
    return r.load()


def column_types(spec: TableSpec) -> str:
    """``createTableColumnTypes`` text so a created table gets the stored limits."""
    names = {"string": None, "int": "INTEGER", "tinyint": "SMALLINT", "date": "DATE",
             "timestamp_ntz": "TIMESTAMP"}
    out = []
    for c in spec.columns:
        if c.stored_type.startswith("decimal"):
            out.append(f"{c.name} {c.stored_type.upper()}")
        elif c.max_chars is not None:
            out.append(f"{c.name} VARCHAR({c.max_chars})")
        elif names.get(c.stored_type):
            out.append(f"{c.name} {names[c.stored_type]}")
    return ", ".join(out)


def append_jdbc(batch: DataFrame, target: JdbcTarget, spec: TableSpec, *, batch_size: int = 5000,
                num_partitions: int = 8, parents: dict[str, DataFrame] | None = None) -> int:
    """Check a cleaned batch and append it to a JDBC table in batches of ``batch_size`` rows."""
    staged = stage(batch.select(*spec.column_names))
    results = dict((r.constraint_name, int(r.violations)) for r in run_checks(staged, spec, None, parents).collect())
    rows = results.pop("__rows")
    bad = [(c, n) for c, n in results.items() if n > 0]
    if bad:
        raise LoadRejected(target.table, bad)
    if rows == 0:
        return 0
    w = (conform(staged, spec).coalesce(num_partitions).write.format("jdbc").mode("append")
         .option("url", target.url).option("dbtable", target.table).option("batchsize", batch_size)
         .option("createTableColumnTypes", column_types(spec)))
    for k, v in target.properties.items():
        w = w.option(k, v)
    w.save()
    return rows
