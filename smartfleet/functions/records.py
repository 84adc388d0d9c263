"""Column expressions over snapshot rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smartfleet.functions.sql import ident, named_struct, text
from smartfleet.layout import KEY_COLUMNS, LAYOUT, READING_COLUMNS, READINGS_FROM_RAW

_READINGS = "array(" + ", ".join(ident(c) for c in READING_COLUMNS) + ")"
_HAS_READINGS = "coalesce(" + ", ".join(ident(c) for c in READINGS_FROM_RAW) + ") IS NOT NULL"


def readings() -> Column:
    """The 90 readings of a row as one array in layout order, null readings kept."""
    return F.expr(_READINGS).alias("readings")


def record_columns() -> list[Column]:
    """Key columns as stored plus the ``readings`` array: the shape of a returned record."""
    return [F.col(c) for c in KEY_COLUMNS] + [readings()]


def as_records(df: DataFrame, *leading: str) -> DataFrame:
    """Project wide snapshot rows to ``leading`` columns, the key columns and ``readings``."""
    return df.select(*[F.col(c) for c in leading], *record_columns())


def from_records(df: DataFrame, *leading: str) -> DataFrame:
    """Expand a ``readings`` array back into the 90 wide columns of the layout."""
    wide = "named_struct(" + ", ".join(
        f"'{c}', readings[{i}]" for i, c in enumerate(READING_COLUMNS)) + ")"
    return df.select(*[F.col(c) for c in leading], *[F.col(c) for c in KEY_COLUMNS],
                     F.expr(wide).alias("_r")).select("*", "_r.*").drop("_r")


def has_readings() -> Column:
    """True when smart_1_raw or any later column holds a value (zeros count)."""
    return F.expr(_HAS_READINGS)


def newest_first_key(partition: str = "serial_number") -> Column:
    """A struct whose maximum is a drive's newest row: by date, then the other columns.

    Struct comparison orders null fields first, so the maximum prefers non-null values,
    which is a descending order with nulls last on every field.
    """
    return F.expr(named_struct([c for c in LAYOUT if c != partition]))


def layout_order_desc(exclude: tuple[str, ...] = ()) -> list[Column]:
    """Every layout column except ``exclude``, descending with nulls last, in layout order.

    Plain column sort keys (not one struct key) keep the sort's schema narrow enough for
    whole-stage code generation.
    """
    return [F.desc_nulls_last(c) for c in LAYOUT if c not in exclude]


def unpack(df: DataFrame, struct_col: str, kept: tuple[str, ...] = ()) -> DataFrame:
    """Wide layout rows from a struct of layout fields plus top-level ``kept`` columns."""
    fields = [f"{text(c)}, {ident(c) if c in kept else ident(struct_col) + '.' + ident(c)}"
              for c in LAYOUT]
    return df.select(F.expr("named_struct(" + ", ".join(fields) + ")").alias("_u")).select("_u.*")
