"""A date-partitioned snapshot table that is updated by writing new versions of days.

Layout: ``<table>/date=<day>/v=<run>/part-*.parquet`` plus ``<table>/_commits/<run>``.
A merge writes new version folders only for the days it changes, in one Spark job, and
then writes its commit marker. The current content of a day is its newest version whose
run has a marker, so a run that stops before its marker leaves the table as it was, and
nothing is ever deleted or rewritten in place.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.functions.sql import ident
from smartfleet.layout import snapshot_schema
from smartfleet.operators.selection import distinct_rows
from smartfleet.sources.tables import in_layout

COMMITS = "_commits"

# A task sorts its rows by day before it writes them, so it gets at most about this many.
TASK_ROWS = 250_000
# Up to this many partitions (spark.shuffle.sort.bypassMergeThreshold), Spark deals rows straight
# into files. For more it gathers them in memory first, and spills wide ones. Tasks of a very
# large table therefore get more rows, up to what they can still sort in memory.
UNSPILLED_PARTS = 200
MOST_TASK_ROWS = 1_000_000
# Small tables are spread over all cores, but not in smaller parts than this.
LEAST_ROWS = 10_000
# So many leading columns tell the rows of a day apart; hashing all of a wide row is slow.
HASHED = 10


def committed_runs(spark: SparkSession, table: str) -> set[str]:
    return set(storage.children(spark, f"{table}/{COMMITS}"))


def current_paths(spark: SparkSession, table: str) -> dict[str, str]:
    """Day -> folder of its newest committed version (one listing per day folder)."""
    runs = committed_runs(spark, table)
    out = {}
    for day_dir in storage.children(spark, table):
        if not day_dir.startswith("date="):
            continue
        versions = [v for v in storage.children(spark, f"{table}/{day_dir}")
                    if v.startswith("v=") and v[2:] in runs]
        if versions:
            out[day_dir[5:]] = f"{table}/{day_dir}/{max(versions)}"
    return out


def exists(spark: SparkSession, table: str) -> bool:
    return bool(committed_runs(spark, table))


def days_since(spark: SparkSession, table: str, other: str) -> list[str]:
    """Days of ``table`` written after the last commit of ``other``, a table derived from it."""
    last = max(committed_runs(spark, other), default="")
    return [day for day, path in current_paths(spark, table).items()
            if path.rsplit("/v=", 1)[1] > last]


def read_days(spark: SparkSession, table: str, days: list[str] | None = None) -> DataFrame | None:
    """Current rows of any table kept by day, optionally only for ``days``; None if it has none."""
    paths = current_paths(spark, table)
    if days is not None:
        wanted = {str(d) for d in days}
        paths = {d: p for d, p in paths.items() if d in wanted}
    if not paths:
        return None
    df = spark.read.option("basePath", table).parquet(*sorted(paths.values()))
    return df.withColumn("date", F.col("date").cast("date")).drop("v")


def read_current(spark: SparkSession, table: str, days: list[str] | None = None) -> DataFrame:
    """The table's current snapshot rows in layout order, optionally only for ``days``."""
    rows = read_days(spark, table, days)
    return spark.createDataFrame([], snapshot_schema()) if rows is None else in_layout(rows)


def task_rows(total: int, cores: int) -> int:
    """How many of ``total`` rows a writing task gets."""
    size = min(TASK_ROWS, max(LEAST_ROWS, -(-total // cores)))
    return max(size, min(MOST_TASK_ROWS, -(-total // UNSPILLED_PARTS)))


def by_day(rows: DataFrame) -> DataFrame:
    """``rows`` day after day, in partitions of about equally many rows.

    Each row takes a place among its day's rows by the hash of its first columns, and every
    partition holds a stretch of these places. A day thus lies in few partitions, however
    well its rows compress, and a large one is split. The wide rows get no further columns.
    """
    counts = rows.groupBy("date").agg(F.count("*").alias("n")).orderBy("date").collect()
    total = sum(r["n"] for r in counts)
    if not total:
        return rows
    size = task_rows(total, rows.sparkSession.sparkContext.defaultParallelism)
    starts = accumulate((r["n"] for r in counts), initial=0)
    days = ", ".join(f"'{r['date']}', struct({start}L, {r['n']}L)" for r, start in zip(counts, starts))
    day = f"map({days})[coalesce(CAST(date AS string), 'None')]"
    row = "xxhash64(" + ", ".join(ident(c) for c in rows.columns[:HASHED]) + ")"
    part = F.expr(f"CAST(({day}.col1 + pmod({row}, {day}.col2)) DIV {size} AS int)")
    return rows.repartitionById(-(-total // size), part)


def write_days(spark: SparkSession, table: str, rows: DataFrame) -> str:
    """Write ``rows`` as new versions of their days and commit them; returns the run id."""
    run = storage.run_id()
    (by_day(rows.withColumn("v", F.lit(run)))
     .write.mode("append").partitionBy("date", "v").parquet(table))
    commit(spark, table, run)
    return run


def commit(spark: SparkSession, table: str, run: str) -> None:
    """Make a run's versions current; a run without any notes that all days are up to date."""
    storage.mark(spark, f"{table}/{COMMITS}/{run}")


def initialize(spark: SparkSession, table: str, rows: DataFrame) -> str:
    """Create the table from ``rows`` with identical repeated rows reduced to one."""
    return write_days(spark, table, distinct_rows(in_layout(rows)))


def merge(spark: SparkSession, table: str, winners: DataFrame) -> list[str]:
    """Upsert one row per (serial_number, date) from ``winners`` into the table.

    Winners that stand in the table already are left out, so taking in the same rows again
    writes nothing. Only the days of the others are rewritten: their current rows with other
    keys (distinct), plus the winners. Returns the days rewritten.
    """
    keys = ["serial_number", "date"]
    winners = storage.checkpoint(in_layout(winners))
    incoming = [str(r["date"]) for r in winners.select("date").distinct().collect()]
    digest = F.xxhash64(*winners.columns)
    stored = (read_current(spark, table, incoming).groupBy(*keys)
              .agg(F.count("*").alias("_rows"), F.max(digest).alias("_digest")))
    same = (F.col("_rows") == 1) & (F.col("_digest") == digest)
    changed = storage.checkpoint(winners.join(stored, keys, "left")
                                 .where(~F.coalesce(same, F.lit(False))).select(*winners.columns))
    days = sorted(str(r["date"]) for r in changed.select("date").distinct().collect())
    if days:
        kept = (read_current(spark, table, days)
                .join(changed.select(*keys), keys, "left_anti").distinct())
        write_days(spark, table, kept.unionByName(changed))
    return days
