"""Binning readings into labels and mining the labels."""

import math

from smartfleet.functions.items import basket_line, items, parse_basket_line
from smartfleet.layout import Bin
from smartfleet.operators.itemsets import (
    frequent_itemsets, group_sizes, grouped_frequent_itemsets)
from smartfleet.plans.mining import failed_baskets

from rows import snapshot_rows


def _failed(spark, pairs):
    return snapshot_rows(spark, [
        {"serial_number": f"S{i}", "date": 1, "failure": 1, "smart_4_raw": a, "smart_5_raw": b,
         "smart_1_raw": 0}
        for i, (a, b) in enumerate(pairs)])


def test_values_on_a_cut_give_two_labels_and_zeros_none(spark):
    df = _failed(spark, [(5, 8), (28, 8), (30, 0), (1, None), (0, 0)])
    got = sorted(tuple(r.items) for r in failed_baskets(df).collect())
    assert got == sorted([("REALLOC_0", "S&S_0"), ("REALLOC_0", "S&S_0", "S&S_1"),
                          ("S&S_1",), ("S&S_0",), ()])


def test_itemsets_count_empty_baskets_in_the_cohort_size(spark):
    df = _failed(spark, [(5, 8), (28, 8), (30, 0), (1, None), (0, 0)])
    got = {r.itemset: (r.freq, r.support) for r in
           frequent_itemsets(failed_baskets(df), 0.4).collect()}
    assert got == {"S&S_0": (3, 0.6), "S&S_1": (2, 0.4), "REALLOC_0": (2, 0.4),
                   "REALLOC_0 S&S_0": (2, 0.4)}


def test_threshold_is_computed_in_double(spark):
    def min_count(support, n):
        return group_sizes(spark.range(n).selectExpr("'g' AS g"), "g", support).first().threshold
    assert min_count(0.07, 100) == math.ceil(0.07 * 100) == 8
    assert min_count(0.4, 5) == 2


def test_learned_bins_label_closed_ranges(spark):
    bins = [Bin("A", "smart_9_raw", 0, "A_0", 1, 10), Bin("A", "smart_9_raw", 1, "A_1", 10, None)]
    df = snapshot_rows(spark, [{"serial_number": "x", "date": 1, "smart_9_raw": v}
                               for v in (0, 1, 10, 11, None, -3)])
    got = [tuple(r.items) for r in df.select("smart_9_raw", items(bins)).orderBy(
        "smart_9_raw").collect()]
    assert sorted(got) == sorted([(), (), (), ("A_0",), ("A_0", "A_1"), ("A_1",)])


def test_basket_lines_round_trip(spark):
    # Made-up stored baskets: doubled spaces, a repeated label and an empty line.
    lines = spark.createDataFrame([("A_0 B_1 ",), ("A_0  A_0 ",), ("",)], "line string")
    parsed = lines.select(parse_basket_line("line").alias("items"))
    assert [sorted(r.items) for r in parsed.collect()] == [["A_0", "B_1"], ["A_0"], []]
    back = parsed.select(basket_line("items").alias("line")).collect()
    assert [r.line for r in back] == ["A_0 B_1 ", "A_0 ", ""]


def test_grouped_mining_equals_mining_each_group(spark):
    rows = []
    for g, n in (("big", 40), ("small", 3), ("mid", 11)):
        for i in range(n):
            labels = ["X"] + (["Y"] if i % 2 == 0 else []) + (["Z"] if i % 3 == 0 else [])
            rows.append((g, labels if i % 7 else []))
    baskets = spark.createDataFrame(rows, "g string, items array<string>")
    grouped = {(r.g, r.itemset): (r.freq, r.baskets) for r in
               grouped_frequent_itemsets(baskets, "g", 0.4).collect()}
    each = {}
    for g in ("big", "small", "mid"):
        part = baskets.where(f"g = '{g}'")
        n = part.count()
        for r in frequent_itemsets(part, 0.4).collect():
            each[(g, r.itemset)] = (r.freq, n)
    assert grouped == each


def test_subsets_of_frequent_itemsets_are_frequent(spark, data_dir):
    from smartfleet.plans.mining import healthy_itemsets
    found = {r.itemset: r.freq for r in healthy_itemsets(spark, f"{data_dir}/odd").collect()}
    for itemset, freq in found.items():
        labels = itemset.split(" ")
        for drop in range(len(labels)):
            if len(labels) > 1:
                sub = " ".join(labels[:drop] + labels[drop + 1:])
                assert sub in found and found[sub] >= freq
