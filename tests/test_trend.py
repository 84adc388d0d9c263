"""The pre-failure window and per-offset mining on hand-worked drives (n = 2)."""

from smartfleet.functions.items import items
from smartfleet.operators import cohorts as C
from smartfleet.operators.history import newest_records
from smartfleet.plans.trend import mine_offsets, trend_matrix

from rows import snapshot_rows


def _drives(spark):
    rows = []
    for d, (a, b) in zip((1, 2, 3, 4), ((5, 0), (5, 0), (5, 8), (5, 8))):
        rows.append({"serial_number": "A", "date": d, "smart_4_raw": a, "smart_5_raw": b,
                     "failure": int(d == 4)})
    rows += [{"serial_number": "B", "date": 1, "smart_4_raw": 30, "smart_5_raw": 0},
             {"serial_number": "B", "date": 4, "smart_4_raw": 30, "smart_5_raw": 8, "failure": 1},
             {"serial_number": "C", "date": 4, "smart_4_raw": 5, "smart_5_raw": 8, "failure": 1}]
    rows += [{"serial_number": "D", "date": d, "smart_4_raw": 5, "smart_5_raw": 0}
             for d in (1, 2, 3, 4)]
    return snapshot_rows(spark, rows)


def test_window_keeps_n_plus_one_records_of_drives_with_n(spark):
    window = newest_records(C.failed_drive_history(_drives(spark)), 2)
    got = sorted((r.serial_number, r.offset, r.date.day) for r in window.collect())
    assert got == [("A", 0, 4), ("A", 1, 3), ("A", 2, 2), ("B", 0, 4), ("B", 1, 1)]


def test_trend_counts_per_offset(spark):
    window = newest_records(C.failed_drive_history(_drives(spark)), 2)
    trend = trend_matrix(mine_offsets(window.select("offset", items())), 2)
    got = {r.itemset: (r.offset_0, r.offset_1, r.offset_2) for r in trend.collect()}
    assert got == {"REALLOC_0": (2, 1, 0), "S&S_0": (1, 1, 1), "S&S_1": (1, 1, 0),
                   "REALLOC_0 S&S_0": (1, 1, 0), "REALLOC_0 S&S_1": (1, 0, 0)}


def test_healthy_cohort_is_the_last_day_without_failures(spark):
    got = sorted(r.serial_number for r in C.healthy_latest(_drives(spark)).collect())
    assert got == ["D"]


def test_counter_regressions_compare_with_the_previous_record(spark):
    from smartfleet.operators.history import counter_regressions
    df = snapshot_rows(spark, [
        {"serial_number": "A", "date": 1, "smart_9_raw": 10, "smart_12_raw": 5},
        {"serial_number": "A", "date": 2, "smart_9_raw": 20, "smart_12_raw": 5},
        {"serial_number": "A", "date": 2, "smart_9_raw": 20, "smart_12_raw": 5},
        {"serial_number": "A", "date": 3, "smart_9_raw": 15, "smart_12_raw": None},
        {"serial_number": "A", "date": 4, "smart_9_raw": 16, "smart_12_raw": 4},
        {"serial_number": "B", "date": 1, "smart_9_raw": 7},
    ])
    got = sorted((r.serial_number, r.date.day, r.previous_date.day, r.column, r.value,
                  r.previous_value) for r in counter_regressions(df).collect())
    assert got == [("A", 3, 2, "smart_9_raw", 15, 20)]
