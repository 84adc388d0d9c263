"""Strict parsing of comma-separated snapshot lines, field by field, in Spark SQL.

Fields are unquoted and split on every comma. A date must read ``yyyy-MM-dd``; a number
must be an optional minus and digits that fit the column type; anything else, or an
empty field, becomes null in that field only. Text is kept exactly, empty text is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from smartfleet.functions.sql import ident
from smartfleet.layout import LAYOUT, READING_COLUMNS

FIELD_COUNT = len(LAYOUT)
# \z, written as in an SQL string, is the very end; $ would also match before a line end.
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
_INTEGER = r"^-?[0-9]+\\z"


def strip_cr(col: str = "line") -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(col), "\r\\z", "")


def split_fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def _get(fields: str, i: int) -> str:
    return f"get({ident(fields)}, {i})"


def _integer(f: str, sql_type: str) -> str:
    return f"CASE WHEN {f} RLIKE '{_INTEGER}' THEN try_cast({f} AS {sql_type}) END"


def parsed_struct(fields: str = "_fields") -> Column:
    """The key columns and the ``readings`` array, as one struct, parsed from ``fields``.

    The 90 readings stay one array (one field to the planner, so whole-stage code
    generation stays on), parsed by a single lambda over their positions.
    """
    reading = (f"x -> CASE WHEN get({ident(fields)}, x) RLIKE '{_INTEGER}' "
               f"THEN try_cast(get({ident(fields)}, x) AS bigint) END")
    parts = [
        f"'date', CASE WHEN {_get(fields, 0)} RLIKE '{_DATE}' "
        f"THEN try_to_date({_get(fields, 0)}, 'yyyy-MM-dd') END",
        f"'serial_number', nullif({_get(fields, 1)}, '')",
        f"'model', nullif({_get(fields, 2)}, '')",
        f"'capacity_bytes', {_integer(_get(fields, 3), 'bigint')}",
        f"'failure', {_integer(_get(fields, 4), 'int')}",
        f"'readings', transform(sequence(5, {4 + len(READING_COLUMNS)}), {reading})",
    ]
    return F.expr("named_struct(" + ", ".join(parts) + ")")
