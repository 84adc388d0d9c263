"""Small snapshot tables built by the tests, in the 95-column layout."""

import datetime as dt

from smartfleet.layout import LAYOUT, snapshot_schema


def day(n: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(days=n - 1)


def snapshot_rows(spark, rows: list[dict]):
    """A DataFrame of snapshot rows; unspecified columns are null, ``date`` may be a day number."""
    out = []
    for r in rows:
        r = dict(r)
        if isinstance(r.get("date"), int):
            r["date"] = day(r["date"])
        r.setdefault("model", "M1")
        r.setdefault("capacity_bytes", 1000)
        r.setdefault("failure", 0)
        out.append(tuple(r.get(c) for c in LAYOUT))
    return spark.createDataFrame(out, snapshot_schema())
