"""Per-drive history: each drive's records numbered newest first, its last record, gaps.

Order within a drive is by date descending, ties by the remaining layout columns
descending with nulls last, so every run numbers the same rows the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smartfleet.functions.records import layout_order_desc, newest_first_key, unpack
from smartfleet.functions.sql import ident
from smartfleet.layout import KEY_COLUMNS, LAYOUT
from smartfleet.operators.ranking import followed, key_sizes
from smartfleet.operators.selection import few, on_drive_days
from smartfleet.storage import checkpoint


def newest_first():
    """Sort keys of a drive's rows, newest first."""
    return layout_order_desc(exclude=("serial_number",))


# Copies of one record are numbered in runs of at most this many.
RUN = 10_000


def record_offsets(df: DataFrame) -> DataFrame:
    """``serial_number, offset, date, failure, records`` for every row, 0 being the newest.

    ``records`` is the drive's row count. Rows that agree in the key columns are
    interchangeable here, so they are counted first and numbered from those counts: the
    readings are never read, and a drive's window holds one row per day and version.
    """
    counts = df.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("n"))
    drive = Window.partitionBy("serial_number")
    order = [F.desc_nulls_last(c) for c in KEY_COLUMNS if c != "serial_number"]
    ends = counts.select(
        "*", F.sum("n").over(drive.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)).alias("end"),
        F.sum("n").over(drive).alias("records"))
    runs = ends.withColumn("start", F.explode(F.expr(f"sequence(end - n, end - 1, {RUN}L)")))
    # a record with very many copies is spread over tasks before its runs are written out
    return (runs.repartition("serial_number", "start")
            .withColumn("offset", F.explode(F.expr(f"sequence(start, least(start + {RUN}, end) - 1)")))
            .select("serial_number", "offset", "date", "failure", "records"))


def newest_records(df: DataFrame, n: int) -> DataFrame:
    """The newest ``n + 1`` rows of every drive with at least ``n`` rows, with ``offset``.

    ``row_number() <= n + 1`` is planned as a window group limit: each map task keeps
    only its ``n + 1`` newest rows per drive before the shuffle, so a drive with many
    rows sends little. Row counts come from a separate partial aggregation.
    """
    w = Window.partitionBy("serial_number").orderBy(*newest_first())
    top = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n + 1)
    enough = key_sizes(df, "serial_number").where(F.col("records") >= n)
    return (top.join(enough.select("serial_number"), "serial_number", "left_semi")
            .withColumn("offset", (F.col("_rn") - 1).cast("int")).drop("_rn"))


def newest_per_drive(df: DataFrame) -> DataFrame:
    """Each drive's ``serial_number`` and its newest row as the struct ``r``.

    Its last date comes from a narrow hash aggregation; only rows of that date, usually
    one, are then compared as whole records.
    """
    last = df.groupBy("serial_number").agg(F.max("date").alias("date"))
    return (on_drive_days(df, last).groupBy("serial_number")
            .agg(F.max(newest_first_key()).alias("r")))


def latest_record(df: DataFrame) -> DataFrame:
    """Each drive's own newest row; rows without a serial number or date belong to none."""
    dated = df.where(F.col("serial_number").isNotNull() & F.col("date").isNotNull())
    return unpack(newest_per_drive(dated), "r", kept=("serial_number",))


def drive_summary(df: DataFrame) -> DataFrame:
    """Per drive: latest model, number of models, first and last date, records and failures.

    Distinct days and distinct models are counted by two stacked aggregations, one over
    drive-days and one over the few models of a drive.
    """
    fail = F.col("failure") == 1
    days = df.groupBy("serial_number", "date").agg(
        F.count("*").alias("n"), F.count_if(fail).alias("fails"))
    lives = days.groupBy("serial_number").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("n").alias("records"), F.count("date").alias("days"),
        F.sum("fails").alias("failures"),
        F.min(F.when(F.col("fails") > 0, F.col("date"))).alias("first_failure"))
    models = (df.groupBy("serial_number", "model").agg(F.max("date").alias("date"))
              .groupBy("serial_number").agg(
                  F.max(F.struct("date", "model")).getField("model").alias("model"),
                  F.count("model").alias("models")))
    return lives.join(models, "serial_number")


def first_failures(df: DataFrame) -> DataFrame:
    return (df.where(F.col("failure") == 1).groupBy("serial_number")
            .agg(F.min("date").alias("first_failure")))


def post_failure_records(df: DataFrame) -> DataFrame:
    """Rows dated after their drive's first failure, with that date and the days since."""
    return (df.join(few(checkpoint(first_failures(df))), "serial_number")
            .where(F.col("date") > F.col("first_failure"))
            .withColumn("days_after", F.datediff("date", "first_failure").cast("int")))


def missing_days(df: DataFrame) -> DataFrame:
    """Per drive: reporting span, days with a row, days missing and the longest gap.

    Rows are first reduced to distinct (drive, date) pairs, so a window over a drive holds
    at most one row per calendar day.
    """
    days = df.select("serial_number", "date").distinct()
    w = Window.partitionBy("serial_number").orderBy("date")
    gaps = days.withColumn("_gap", F.datediff("date", F.lag("date").over(w)) - 1)
    return (gaps.groupBy("serial_number").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count("*").alias("days"), F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"))
        .withColumn("span", (F.datediff("last_date", "first_date") + 1).cast("long"))
        .withColumn("missing", F.col("span") - F.col("days"))
        .select("serial_number", "first_date", "last_date", "days", "span", "missing",
                F.col("longest_gap").cast("long")))


def duplicate_keys(df: DataFrame) -> DataFrame:
    """Drive-days with more than one row: copies, and distinct versions among them.

    Copies per key come from a two-column aggregation; only the rows of repeated keys
    (a small share) are then grouped by the whole row to count distinct versions.
    """
    keys = ["serial_number", "date"]
    copies = checkpoint(df.groupBy(*keys).agg(F.count("*").alias("copies"))
                        .where(F.col("copies") > 1))
    repeated = on_drive_days(df, copies)
    row = F.expr("struct(" + ", ".join(ident(c) for c in LAYOUT) + ")").alias("_row")
    versions = (repeated.groupBy(row).agg(F.count("*").alias("_n"))
                .groupBy(F.col("_row.serial_number").alias("serial_number"),
                         F.col("_row.date").alias("date"))
                .agg(F.count("*").alias("versions")))
    return copies.join(versions, keys).select("serial_number", "date", "copies", "versions")


# Counters that only grow over a drive's life: power-on hours, power cycles, load cycles.
GROWING_COUNTERS = ("smart_9_raw", "smart_12_raw", "smart_193_raw")


def counter_regressions(df: DataFrame, counters: tuple[str, ...] = GROWING_COUNTERS) -> DataFrame:
    """Records where a growing counter is lower than on the drive's previous record.

    Records are numbered newest first, so the previous record is the one that follows.
    """
    ranked = followed(df, "serial_number", newest_first(), ["date", *counters], name="offset")
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                                 F.col("following")[c].alias("previous_value"))
                        for c in counters])
    return (ranked.select("serial_number", F.col("offset").cast("int"), "date",
                          F.col("following.date").alias("previous_date"), F.inline(entries))
            .where(F.col("value") < F.col("previous_value")))


# Error counters that tend to rise before a failure.
ERROR_COUNTERS = ("smart_5_raw", "smart_187_raw", "smart_196_raw", "smart_197_raw",
                  "smart_198_raw")


def failure_lead_times(df: DataFrame, counters: tuple[str, ...] = ERROR_COUNTERS) -> DataFrame:
    """Per failed drive: its first failure, the first earlier-or-same-day record where an
    error counter rose over the drive's previous record, and the days between them.

    Only records up to the first failure count.
    """
    first = checkpoint(first_failures(df))
    before = (df.join(few(first), "serial_number").where(F.col("date") <= F.col("first_failure"))
              .drop("first_failure"))
    ranked = followed(before, "serial_number", newest_first(), ["date", *counters], name="offset")
    rose = F.lit(False)
    for c in counters:
        rose = rose | F.coalesce(F.col(c) > F.col("following")[c], F.lit(False))
    rises = ranked.where(rose).groupBy("serial_number").agg(
        F.min("date").alias("first_rise"), F.count("*").alias("rising_records"))
    return (first.join(rises, "serial_number", "left")
            .select("serial_number", "first_failure", "first_rise",
                    F.datediff("first_failure", "first_rise").cast("int").alias("lead_days"),
                    F.coalesce("rising_records", F.lit(0)).alias("rising_records")))
