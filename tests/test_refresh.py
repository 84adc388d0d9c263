"""Stored itemsets follow the incoming files."""

import pytest

from compare import assert_same, duck, rows_of_spark
from smartfleet import storage
from smartfleet.plans import ingest, refresh


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_refreshed_itemsets_equal_their_sql(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    found = refresh.refresh_itemsets(spark, folder)
    assert_same(found, duck(folder), refresh.REFRESH_ITEMSETS_SQL)
    stored = spark.read.parquet(storage.latest_version(
        spark, f"{ingest.merged_home(spark, folder)}/itemsets"))
    assert rows_of_spark(stored) == rows_of_spark(found.where("change != 'gone'").select(
        "cohort", "itemset", "freq_after", "support_after"))


def test_changes_between_baskets(spark):
    def baskets(*rows):
        return spark.createDataFrame([(list(r),) for r in rows], "items array<string>")
    found = {r.itemset: tuple(r)[1:] for r in refresh.itemset_changes(
        baskets("a", "ab", "ab", "", "c"), baskets("ac", "c", "c", "b")).collect()}
    assert found == {"a": (3, 1, 0.6, 0.25, "gone"), "b": (2, 1, 0.4, 0.25, "gone"),
                     "a b": (2, 0, 0.4, 0.0, "gone"), "c": (1, 3, 0.2, 0.75, "new")}
    nothing = baskets("a").limit(0)
    assert refresh.itemset_changes(nothing, nothing).collect() == []
    assert [tuple(r) for r in refresh.itemset_changes(nothing, baskets("a")).collect()] == [
        ("a", 0, 1, None, 1.0, "new")]
