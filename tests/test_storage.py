"""Stored cohorts, versioned tables and the snapshot merge."""

from compare import rows_of_spark
from smartfleet import storage
from smartfleet.plans import cohorts, ingest
from smartfleet.sources import snapshot_store
from smartfleet.sources.tables import read_snapshot_table


def test_failed_cohort_is_reused_only_when_committed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    df = read_snapshot_table(spark, folder)
    source = f"test-reuse-{storage.run_id()}"
    failed1, latest1 = cohorts.store_cohorts(spark, df, source)
    failed2, latest2 = cohorts.store_cohorts(spark, df, source)
    assert failed1 == failed2 and latest1 != latest2
    assert storage.latest_version(spark, storage.store_dir(spark, "latest_snapshot", source)) \
        == latest2
    failed3, _ = cohorts.store_cohorts(spark, df, source, reuse=False)
    assert failed3 != failed1


def test_uncommitted_versions_are_invisible(spark, tmp_path):
    table = tmp_path / "t"
    spark.createDataFrame([(1,)], "x int").write.parquet(str(table / "v=20230101T000000-aaaa"))
    # A later version whose write stopped before the commit marker.
    (table / "v=20230102T000000-bbbb").mkdir()
    (table / "v=20230102T000000-bbbb" / "part-00000.parquet").write_bytes(b"")
    assert storage.latest_version(spark, str(table)).endswith("v=20230101T000000-aaaa")


def test_merge_rewrites_only_changed_days_and_is_idempotent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = storage.store_dir(spark, "snapshot_table", f"test-merge-{storage.run_id()}")
    snapshot_store.initialize(spark, table, read_snapshot_table(spark, folder))
    before = snapshot_store.current_paths(spark, table)
    from smartfleet.operators import ingest as I
    from smartfleet.functions.records import from_records
    winners = from_records(I.newest_per_key(I.kept_records(ingest.classified_lines(spark, folder))))
    days = snapshot_store.merge(spark, table, winners)
    after = snapshot_store.current_paths(spark, table)
    changed = {d for d in after if before.get(d) != after[d]}
    assert changed == set(days)
    first = sorted(map(tuple, snapshot_store.read_current(spark, table).collect()), key=repr)
    snapshot_store.merge(spark, table, winners)
    second = sorted(map(tuple, snapshot_store.read_current(spark, table).collect()), key=repr)
    assert first == second


def test_no_task_stores_much_more_than_its_share_of_a_large_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshot_store, "TASK_ROWS", 500)
    monkeypatch.setattr(snapshot_store, "LEAST_ROWS", 1)
    table = str(tmp_path / "t")
    rows = spark.range(5000).selectExpr(
        "CASE WHEN id >= 20 THEN DATE '2023-01-02' WHEN id > 0 THEN DATE '2023-01-01' END AS date", "id")
    snapshot_store.write_days(spark, table, rows)
    assert rows_of_spark(snapshot_store.read_days(spark, table).select("date", "id")) == rows_of_spark(rows)
    files = [r["count"] for r in spark.read.parquet(table).groupBy("_metadata.file_path").count().collect()]
    assert max(files) < 650 and len(files) <= 13


def test_a_very_large_table_is_dealt_to_few_enough_tasks_to_avoid_spilling(spark, monkeypatch):
    monkeypatch.setattr(snapshot_store, "TASK_ROWS", 10)
    monkeypatch.setattr(snapshot_store, "LEAST_ROWS", 1)
    rows = spark.range(5000).selectExpr("date_add(DATE '2023-01-01', CAST(id % 7 AS int)) AS date", "id")
    dealt = snapshot_store.by_day(rows)
    assert dealt.rdd.getNumPartitions() == 200
    assert rows_of_spark(dealt) == rows_of_spark(rows)
    assert snapshot_store.task_rows(10**10, 8) == 1_000_000
