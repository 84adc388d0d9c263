"""Turning readings into item labels: the binning step of itemset mining.

A bin table is a small list of labelled closed ranges per attribute. A raw value yields
the label of every bin whose range holds it, so a value exactly on a cut yields the two
adjacent labels; missing values and values below 1 yield none. As a projection over the
row it needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smartfleet.functions.sql import ident, text
from smartfleet.layout import BIN_TABLE_SCHEMA, Bin, default_bins

# A learned bin table has at most k rows per attribute; anything this large is a mistake.
MAX_BIN_ROWS = 10_000


def bin_condition(b: Bin) -> str:
    """SQL that tells whether a row's raw value lies in a bin; null without a value."""
    v = ident(b.column)
    hit = f"{v} >= {max(b.lower, 1)}"
    return hit if b.upper is None else f"{hit} AND {v} <= {b.upper}"


def items(bins: Iterable[Bin] | None = None) -> Column:
    """Sorted, distinct labels of the bins holding each attribute's raw value; never null."""
    bins = list(default_bins() if bins is None else bins)
    if not bins:
        return F.expr("CAST(array() AS array<string>)").alias("items")
    labels = [f"CASE WHEN {bin_condition(b)} THEN {text(b.item)} END" for b in bins]
    return F.expr("array_sort(array_distinct(array_compact(array("
                  + ", ".join(labels) + "))))").alias("items")


def bins_from_table(bin_table: DataFrame) -> list[Bin]:
    """Read a bin table DataFrame (see ``BIN_TABLE_SCHEMA``) into driver-side bins.

    The table is tiny by construction (at most k bins per attribute); its size is checked.
    """
    rows = bin_table.select(*BIN_TABLE_SCHEMA.names).limit(MAX_BIN_ROWS + 1).collect()
    if len(rows) > MAX_BIN_ROWS:
        raise ValueError(f"bin table has more than {MAX_BIN_ROWS} rows")
    return [Bin(r.attribute, r.column, int(r.bin), r.item, int(r.lower),
                None if r.upper is None else int(r.upper))
            for r in sorted(rows, key=lambda r: (r.attribute, r.bin))]


def bin_table(spark, bins: Iterable[Bin] | None = None) -> DataFrame:
    """The bins as a DataFrame with ``BIN_TABLE_SCHEMA``."""
    bins = list(default_bins() if bins is None else bins)
    return spark.createDataFrame(
        [(b.attribute, b.column, b.bin, b.item, b.lower, b.upper) for b in bins],
        BIN_TABLE_SCHEMA)


def itemset_key(col: str = "items") -> Column:
    """Labels sorted ascending by code point and joined by one space."""
    return F.array_join(F.array_sort(F.col(col)), " ")


def basket_line(col: str = "items") -> Column:
    """A basket as stored in transaction files: each label followed by a space."""
    return F.array_join(F.transform(F.col(col), lambda x: F.concat(x, F.lit(" "))), "")


def parse_basket_line(col: str = "line") -> Column:
    """Labels of a stored basket line: split on spaces, empty pieces dropped, each once."""
    return F.array_distinct(F.array_remove(F.split(F.col(col), " "), ""))
