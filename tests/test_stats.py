"""Daily fleet statistics and failure counts on hand-worked rows."""

import pytest

from smartfleet.operators.stats import daily_failures, daily_fleet_stats

from rows import snapshot_rows


def test_missing_temperature_counts_as_default_only_for_mean_and_deviation(spark):
    df = snapshot_rows(spark, [
        {"serial_number": "a", "date": 1, "capacity_bytes": 100, "smart_194_raw": 30},
        {"serial_number": "b", "date": 1, "capacity_bytes": 200, "smart_194_raw": None},
        {"serial_number": "c", "date": 1, "capacity_bytes": -1, "smart_194_raw": 35},
        {"serial_number": "a", "date": 2, "capacity_bytes": 100, "smart_194_raw": None},
        {"serial_number": "b", "date": 2, "capacity_bytes": 200, "smart_194_raw": 31},
        {"serial_number": "c", "date": 3, "capacity_bytes": -1, "smart_194_raw": None},
    ])
    got = {r.date.day: r for r in daily_fleet_stats(df).collect()}
    d1, d2, d3 = got[1], got[2], got[3]
    assert d1.temp_mean == pytest.approx(30) and d1.temp_stddev == pytest.approx(4.082483, 1e-6)
    assert (d1.drive_count, int(d1.capacity_bytes), d1.temp_min, d1.temp_max) == (3, 300, 30, 35)
    assert d2.temp_mean == pytest.approx(28) and d2.temp_stddev == pytest.approx(3)
    assert (d2.drive_count, int(d2.capacity_bytes), d2.temp_min, d2.temp_max) == (2, 300, 31, 31)
    assert (d3.temp_min, d3.temp_max, int(d3.capacity_bytes)) == (None, None, 0)


def test_capacity_sum_is_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000_000_000
    df = snapshot_rows(spark, [{"serial_number": str(i), "date": 1, "capacity_bytes": big}
                               for i in range(3)])
    assert int(daily_fleet_stats(df).first().capacity_bytes) == 3 * big


def test_days_without_failures_report_zero_and_counts_add_up(spark):
    df = snapshot_rows(spark, [
        {"serial_number": "a", "date": 1}, {"serial_number": "a", "date": 2, "failure": 1},
        {"serial_number": "a", "date": 2, "failure": 1}, {"serial_number": "b", "date": 3},
    ])
    got = {r.date.day: r.failures for r in daily_failures(df).collect()}
    assert got == {1: 0, 2: 2, 3: 0}


def test_model_failure_rate_counts_drives_and_distinct_days(spark):
    from smartfleet.operators.stats import model_failure_rates
    df = snapshot_rows(spark, [
        {"serial_number": "a", "model": "M", "date": 1},
        {"serial_number": "a", "model": "M", "date": 1},
        {"serial_number": "a", "model": "M", "date": 2, "failure": 1},
        {"serial_number": "a", "model": "M", "date": 3, "failure": 1},
        {"serial_number": "b", "model": "M", "date": 1},
        {"serial_number": "c", "model": "N", "date": 1},
    ])
    got = {r.model: r for r in model_failure_rates(df).collect()}
    m = got["M"]
    assert (m.drives, m.drive_days, m.failed_drives, m.failure_rows) == (2, 4, 1, 2)
    assert m.annualized_failure_rate == pytest.approx(365 / 4)
    assert got["N"].failed_drives == 0 and got["N"].annualized_failure_rate == 0
