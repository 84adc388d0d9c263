"""Reading daily CSV files and writing every output line format."""

import os

import pytest
from pyspark.sql import functions as F

from smartfleet.layout import HEADER_LINE, LAYOUT
from smartfleet.sources import writers
from smartfleet.sources.tables import read_snapshot_csv


def _line(**values):
    return ",".join("" if values.get(c) is None else str(values[c]) for c in LAYOUT)


def test_snapshot_csv_folder(spark, tmp_path):
    # Made-up CSV lines: CRLF ends, a short row, unparsable numbers and a header-only file.
    (tmp_path / "in").mkdir()
    good = _line(date="2023-01-02", serial_number="S1", model="M", capacity_bytes=5, failure=0,
                 smart_4_raw=28)
    short = "2023-01-02,S2,M,5,1"
    bad = _line(date="2023-01-02", serial_number="S3", model="M", capacity_bytes="x",
                failure=0, smart_4_raw="30.5")
    (tmp_path / "in" / "2023-01-02.csv").write_bytes(
        (HEADER_LINE + "\r\n" + good + "\r\n" + short + "\r\n" + bad + "\r\n\r\n").encode())
    (tmp_path / "in" / "2023-01-03.csv").write_text(HEADER_LINE + "\n")
    df = read_snapshot_csv(spark, str(tmp_path / "in"))
    got = {r.serial_number: r for r in df.collect()}
    assert set(got) == {"S1", "S2", "S3"}
    assert got["S1"].smart_4_raw == 28 and got["S2"].smart_4_raw is None
    assert got["S3"].capacity_bytes is None and got["S3"].smart_4_raw is None
    assert got["S3"].model == "M" and got["S1"].file_name == "2023-01-02.csv"


def test_reordered_header_fails(spark, tmp_path):
    (tmp_path / "in").mkdir()
    cols = list(LAYOUT)
    cols[1], cols[2] = cols[2], cols[1]
    (tmp_path / "in" / "a.csv").write_text(",".join(cols) + "\n" + _line(date="2023-01-02") + "\n")
    with pytest.raises(Exception):
        read_snapshot_csv(spark, str(tmp_path / "in")).collect()


def _text(path):
    out = []
    for f in sorted(os.listdir(path)):
        if f.startswith("part-"):
            out += open(os.path.join(path, f)).read().splitlines()
    return out


def test_line_formats(spark, tmp_path):
    itemsets = spark.createDataFrame([("A_0 B_1", 0.5)], "itemset string, support double")
    writers.write_itemsets(itemsets, str(tmp_path / "i"))
    assert _text(tmp_path / "i") == ["A_0 B_1, 0.5"]
    trend = spark.createDataFrame([("A B", 3, 2, 0)],
                                  "itemset string, offset_0 long, offset_1 long, offset_2 long")
    writers.write_trend(trend, str(tmp_path / "t"), 2)
    assert _text(tmp_path / "t") == ["[A, B];3;2;0;"]
    baskets = spark.createDataFrame([(["A", "B"],), ([],)], "items array<string>")
    writers.write_transactions(baskets, str(tmp_path / "b"))
    assert sorted(_text(tmp_path / "b")) == ["", "A B "]
    report = spark.createDataFrame([("2023-01-01", 2)], "date string, failures long").select(
        F.to_date("date").alias("date"), "failures")
    writers.write_daily_failures(report, str(tmp_path / "f"))
    assert _text(tmp_path / "f") == ["2023-01-01,2"]


def test_cohort_csv_round_trip(spark, data_dir, tmp_path):
    from smartfleet.operators.cohorts import failure_records
    from smartfleet.sources.tables import read_cohort_csv, read_snapshot_table
    from compare import rows_of_spark
    rows = failure_records(read_snapshot_table(spark, f"{data_dir}/odd"))
    for header in (False, True):
        path = str(tmp_path / f"cohort_{header}")
        writers.write_cohort_csv(rows, path, header=header)
        assert rows_of_spark(read_cohort_csv(spark, path, header=header)) == rows_of_spark(rows)


def test_transactions_round_trip(spark, data_dir, tmp_path):
    from smartfleet.plans.mining import failed_baskets
    from smartfleet.sources.tables import read_snapshot_table, read_transactions
    from compare import rows_of_spark
    baskets = failed_baskets(read_snapshot_table(spark, f"{data_dir}/odd")).select("items")
    writers.write_transactions(baskets, str(tmp_path / "tx"))
    back = read_transactions(spark, str(tmp_path / "tx"))
    assert rows_of_spark(back.select(F.array_sort("items"))) == rows_of_spark(baskets)
