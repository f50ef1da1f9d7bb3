"""Conforming clean lines to a declared warehouse schema.

A declared schema is a list of (column_name, data_type, nullable,
max_chars) rows, read from a small metadata table.  Values are cast with
``try_cast`` so a value that does not fit becomes NULL instead of failing the
job; columns declared NOT NULL then take the type's default.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")

# Unsigned integer types and the signed Spark type wide enough to hold them.
UNSIGNED = {"uint16": "int", "uint32": "bigint", "uint64": "decimal(20,0)"}
UNSIGNED_MAX = {"uint16": 2 ** 16 - 1, "uint32": 2 ** 32 - 1, "uint64": 2 ** 64 - 1}


@dataclass(frozen=True)
class Field:
    name: str
    data_type: str
    nullable: bool = True
    max_chars: int | None = None

    @property
    def spark_type(self) -> str:
        return UNSIGNED.get(self.data_type, self.data_type)


def declared_fields(declared: DataFrame) -> list[Field]:
    """Fields of a declared schema, in ordinal order (small metadata)."""
    rows = declared.orderBy("ordinal").select("column_name", "data_type", "nullable", "max_chars").collect()
    return [Field(r["column_name"], r["data_type"].strip(), bool(r["nullable"]),
                  None if r["max_chars"] is None else int(r["max_chars"])) for r in rows]


def _default(spark_type: str) -> Column:
    if spark_type == "string":
        return F.lit("")
    if spark_type == "date":
        return F.lit("1970-01-01").cast("date")
    if spark_type == "boolean":
        return F.lit(False)
    return F.lit(0).cast(spark_type)


def _cast(value: Column, field: Field) -> Column:
    if field.data_type in UNSIGNED:
        num = value.cast("double")
        ok = (num >= 0) & (num == F.floor(num)) & (num <= F.lit(float(UNSIGNED_MAX[field.data_type])))
        return F.when(ok, value.try_cast(field.spark_type))
    m = _DECIMAL.fullmatch(field.data_type)
    if m:
        # Casting a double to decimal rounds half away from zero; a value
        # that still exceeds the precision becomes NULL.
        return value.cast("double").try_cast(field.data_type)
    return value.try_cast(field.spark_type)


def conform(lines: DataFrame, fields: list[Field]) -> DataFrame:
    """Project and cast ``lines`` to the declared fields, in declared order.

    Columns absent from the lines are NULL; NOT NULL columns fall back to the
    type's default (empty string, 0, 1970-01-01).
    """
    cols = []
    for f in fields:
        src = F.col(f.name) if f.name in lines.columns else F.lit(None).cast("string")
        value = _cast(src, f)
        if not f.nullable:
            value = F.coalesce(value, _default(f.spark_type))
        cols.append(value.cast(f.spark_type).alias(f.name))
    return lines.select(*cols)


def overlong_counts(df: DataFrame, fields: list[Field]) -> DataFrame:
    """One row: per string field with a length limit, the count of longer values."""
    checks = [F.count_if(F.length(F.col(f.name)) > f.max_chars).alias(f.name)
              for f in fields if f.max_chars is not None and f.name in df.columns]
    if not checks:
        return df.sparkSession.createDataFrame([()], "")
    return df.agg(*checks)


class SchemaLimitError(ValueError):
    """Raised when values exceed a declared length limit."""


def check_lengths(df: DataFrame, fields: list[Field], table: str) -> None:
    """Fail when any string exceeds its declared maximum length."""
    row = overlong_counts(df, fields).first()
    if row is None:
        return
    bad = {k: v for k, v in row.asDict().items() if v}
    if bad:
        detail = ", ".join(f"{k}: {v}" for k, v in sorted(bad.items()))
        raise SchemaLimitError(f"{table}: values longer than declared ({detail})")
