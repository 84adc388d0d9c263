"""Analyses over a folder of real CSV files."""

import glob

from smartfleet import storage
from smartfleet.layout import HEADER_LINE, LAYOUT
from smartfleet.plans.csv_analysis import analyze_csv_files


def _line(date, serial, failure, **readings):
    row = {"date": date, "serial_number": serial, "model": "M", "capacity_bytes": "5",
           "failure": str(failure), **readings}
    return ",".join(str(row.get(c, "")) for c in LAYOUT)


def test_all_results_come_from_the_files(spark, tmp_path):
    files = {
        "a.csv": [HEADER_LINE, _line("2023-01-01", "A", 1, smart_4_raw=5, smart_5_raw=8),
                  _line("2023-01-01", "B", 0, smart_4_raw=5)],
        "b.csv": [HEADER_LINE, _line("2023-01-02", "B", 0, smart_4_raw=30),
                  _line("2023-01-02", "C", 0, smart_4_raw="x")],
        "swapped.csv": [HEADER_LINE.replace("serial_number,model", "model,serial_number"),
                        _line("2023-01-03", "M", 1, smart_4_raw=5)]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    got = {(r.cohort, r.itemset): (r.freq, r.support)
           for r in analyze_csv_files(spark, str(tmp_path)).collect()}
    assert got == {("FAILED", "REALLOC_0"): (1, 1.0), ("FAILED", "S&S_0"): (1, 1.0),
                   ("FAILED", "REALLOC_0 S&S_0"): (1, 1.0), ("HEALTHY", "S&S_1"): (1, 0.5)}
    out = max(glob.glob(f"{storage.output_root(spark)}/csv_analysis/*"))
    bad = spark.read.option("header", True).csv(f"{out}/bad_header_files").collect()
    assert [r.file_name for r in bad] == ["swapped.csv"]
    assert spark.read.parquet(f"{out}/failed_cohort").count() == 1
    assert spark.read.parquet(f"{out}/bins").count() > 0
    for name in ("itemset_trend", "daily_failures", "daily_fleet_stats", "column_profile"):
        assert storage.exists(spark, f"{out}/{name}/_SUCCESS")
