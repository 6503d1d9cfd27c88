"""Declarative table specifications.

One :class:`TableSpec` per stored table replaces the three places a schema is
usually written (read types, write types and DDL): it names each column's
batch type (what cleaning produces), stored type (what the table holds),
nullability and limits, plus the primary key and foreign keys. Constraint
checks, conforming casts and DDL are all derived from it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "tinyint": T.ByteType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type for a simple type name such as ``bigint`` or ``decimal(10,2)``."""
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    batch_type: str
    stored_type: str
    nullable: bool = True
    max_chars: int | None = None      # limit in Unicode code points
    max_bytes: int | None = None      # limit in UTF-8 bytes
    min_value: int | None = None      # inclusive numeric range
    max_value: int | None = None
    max_abs: str | None = None        # decimal limit on the absolute value, as text


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def batch_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.batch_type), True)
                             for c in self.columns])

    def stored_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.stored_type), True)
                             for c in self.columns])

    def ddl(self, qualified_name: str, using: str = "parquet", if_not_exists: bool = True) -> str:
        """CREATE TABLE text for a Spark catalog table with the stored types.

        Spark file tables accept neither PRIMARY KEY clauses nor enforced NOT NULL
        on append, so constraints are checked by the load, not the DDL.
        """
        cols = ",\n  ".join(f"`{c.name}` {c.stored_type.upper()}" for c in self.columns)
        ine = "IF NOT EXISTS " if if_not_exists else ""
        return f"CREATE TABLE {ine}{qualified_name} (\n  {cols}\n) USING {using}"
