"""Positions within a key by range partitioning, including one key holding most rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from smartfleet.operators.containment import containment_counts
from smartfleet.operators.ranking import followed, positions


def test_positions_equal_row_number_with_a_hot_key(spark):
    hot = [("hot", i % 997, i) for i in range(6000)]
    cold = [(f"k{i % 37}", i % 5, i) for i in range(700)]
    df = spark.createDataFrame(hot + cold, "key string, a int, b int").repartition(7)
    order = [F.col("a").desc(), F.col("b").asc()]
    got = positions(df, "key", order, partitions=16, hot_rows=1000).select(
        "key", "b", "position")
    w = Window.partitionBy("key").orderBy(*order)
    want = df.select("key", "b", (F.row_number().over(w) - 1).alias("position"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    plain = positions(df, "key", order).select("key", "b", "position")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, want.collect()))


def test_hot_key_is_spread_over_partitions(spark):
    df = spark.createDataFrame([("hot", i) for i in range(4000)], "key string, v int")
    ranged = df.repartitionByRange(8, "key", "v")
    sizes = ranged.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1 and max(r["count"] for r in sizes) < 4000


def test_containment_counts_match_brute_force(spark):
    baskets = [["A", "B", "C"], ["A", "B"], ["B", "C"], [], ["A", "C", "D"], ["A", "B", "C"]] * 3
    itemsets = ["A", "B", "C", "D", "A B", "A C", "B C", "A B C", "E"]
    b = spark.createDataFrame([(x,) for x in baskets], "items array<string>")
    s = spark.createDataFrame([(x,) for x in itemsets], "itemset string")
    got = {r.itemset: r.contained for r in containment_counts(b, s).collect()}
    want = {i: sum(set(i.split()) <= set(x) for x in baskets) for i in itemsets}
    assert got == {k: v for k, v in want.items() if v}


def test_following_rows_are_the_same_for_hot_and_ordinary_keys(spark):
    df = spark.createDataFrame([("hot", i * 7 % 3001, i) for i in range(3000)]
                               + [("k", i, i) for i in range(9)], "key string, a int, b int")
    order = [F.col("a").desc()]
    hot = followed(df, "key", order, ["b"], hot_rows=100).select("key", "position", "b", "following.b")
    plain = followed(df, "key", order, ["b"]).select("key", "position", "b", "following.b")
    assert sorted(map(tuple, hot.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
