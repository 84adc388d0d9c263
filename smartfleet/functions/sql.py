"""Helpers for writing wide column expressions as one Spark SQL expression string.

A snapshot row has 95 columns and the itemizer tests 55 ranges; built from Python
``Column`` objects that is hundreds of driver round trips per plan. One SQL expression
string is parsed once on the JVM and yields the same Catalyst expression.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def named_struct(columns) -> str:
    return "named_struct(" + ", ".join(f"{text(c)}, {ident(c)}" for c in columns) + ")"
