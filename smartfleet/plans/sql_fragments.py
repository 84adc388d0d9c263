"""Pieces of plain SQL (DuckDB dialect) that state what the jobs return.

Each job module keeps a ``<NAME>_SQL`` constant built from these pieces; tests run it over
the same tables, registered as views under their names, and compare it with the job.
"""

from __future__ import annotations

from smartfleet.layout import (
    DEFAULT_TEMPERATURE, HEADER_LINE, LAYOUT, MINED_COLUMNS, READING_COLUMNS, READINGS_FROM_RAW,
    Bin, default_bins,
)

READINGS = "[" + ", ".join(READING_COLUMNS) + "] AS readings"
RECORD = "date, serial_number, model, capacity_bytes, failure, " + READINGS
HAS_READINGS = "coalesce(" + ", ".join(READINGS_FROM_RAW) + ") IS NOT NULL"


def items_expr(prefix: str = "", bins: list[Bin] | None = None) -> str:
    """Sorted labels of the bins (by default the default ones) holding each raw value."""
    cases = []
    for b in bins or default_bins():
        col = prefix + b.column
        cond = f"{col} >= {max(b.lower, 1)}"
        if b.upper is not None:
            cond += f" AND {col} <= {b.upper}"
        cases.append(f"CASE WHEN {cond} THEN '{b.item}' END")
    # list_distinct also drops the NULLs of labels whose bin does not hold the value.
    return "list_sort(list_distinct([" + ", ".join(cases) + "]))"


ITEMS = items_expr()
LATEST_DAY = "(SELECT max(date) FROM smart_daily)"
FAILED_ROWS = f"SELECT * FROM smart_daily WHERE failure = 1 AND {HAS_READINGS}"
HEALTHY_ROWS = f"SELECT * FROM smart_daily WHERE failure = 0 AND date = {LATEST_DAY}"

ORDER_NEWEST_FIRST = ", ".join(
    f"{c} DESC NULLS LAST" for c in LAYOUT if c != "serial_number")

WINDOW_ROWS = f"""
  SELECT * FROM (
    SELECT h.*, row_number() OVER (PARTITION BY serial_number ORDER BY {ORDER_NEWEST_FIRST}) - 1
             AS "offset",
           count(*) OVER (PARTITION BY serial_number) AS records
    FROM smart_daily h
    WHERE serial_number IN (SELECT serial_number FROM smart_daily WHERE failure = 1)
  ) WHERE records >= {{n}} AND "offset" <= {{n}}
"""


def window_rows(n: int = 30) -> str:
    return WINDOW_ROWS.format(n=n)


def frequent_itemsets(baskets_sql: str, min_support: float = 0.4) -> str:
    """Frequent itemsets per group ``g`` of baskets ``(g, items)``, by subset enumeration.

    Only labels frequent within their group can be in a frequent itemset, so baskets are
    cut down to those before their subsets are enumerated with a recursive CTE.
    """
    return f"""
WITH RECURSIVE b AS (
  SELECT g, row_number() OVER () AS bid, items FROM ({baskets_sql})
), n AS (
  SELECT g, count(*) AS n, ceil({min_support}::DOUBLE * count(*)) AS t FROM b GROUP BY g
), e AS (
  SELECT DISTINCT g, bid, item FROM (SELECT g, bid, unnest(items) AS item FROM b)
), ef AS (
  SELECT e.g, e.bid, e.item FROM e JOIN (
    SELECT e.g, e.item FROM e JOIN n USING (g) GROUP BY e.g, e.item, n.t
    HAVING count(*) >= n.t) f ON e.g = f.g AND e.item = f.item
), s(g, bid, itemset, last, k) AS (
  SELECT g, bid, item, item, 1 FROM ef
  UNION ALL
  SELECT s.g, s.bid, s.itemset || ' ' || ef.item, ef.item, s.k + 1
  FROM s JOIN ef ON s.g = ef.g AND s.bid = ef.bid AND ef.item > s.last
)
SELECT s.g, s.itemset, CAST(s.k AS INTEGER) AS size, count(*) AS freq,
       count(*) / any_value(n.n) AS support, any_value(n.n) AS baskets
FROM s JOIN n ON s.g = n.g
GROUP BY s.g, s.itemset, s.k
HAVING count(*) >= any_value(n.t)
"""


__all__ = [
    "DEFAULT_TEMPERATURE", "FAILED_ROWS", "HAS_READINGS", "HEADER_LINE", "HEALTHY_ROWS",
    "ITEMS", "LATEST_DAY", "MINED_COLUMNS", "ORDER_NEWEST_FIRST", "READINGS", "RECORD",
    "frequent_itemsets", "items_expr", "window_rows",
]
