"""The order in which drives reach new value levels, and which orders precede failures.

Each drive gains a label at most once, so its history is a short list of labels by date.
Drives with the same list count as one row with a weight. Sequences then grow label by label:
a list that shows a frequent sequence shows a longer one for each label gained later on.
Sequences below the threshold are dropped at each length, as no longer one can be frequent.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smartfleet import storage
from smartfleet.functions.items import items


def gained_labels(df: DataFrame) -> DataFrame:
    """``serial_number, failed, gained``: per drive the labels it gained after its first date.

    ``gained`` holds ``(step, item)``, where labels gained on one date share a step. Rows after
    a drive's first failure are left out. Repeated rows change nothing.
    """
    failures = (df.where("failure = 1").groupBy("serial_number")
                .agg(F.min("date").alias("failed_on")))
    rows = (df.select("serial_number", "date", items()).join(failures, "serial_number", "left")
            .where("failed_on IS NULL OR date <= failed_on"))
    drives = rows.groupBy("serial_number").agg(F.min("date").alias("first_date"),
                                               F.first("failed_on").alias("failed_on"))
    first = (rows.select("serial_number", F.explode("items").alias("item"), "date")
             .groupBy("serial_number", "item").agg(F.min("date").alias("date")))
    later = (first.join(drives.select("serial_number", "first_date"), "serial_number")
             .where("date > first_date").groupBy("serial_number")
             .agg(F.sort_array(F.collect_list(F.struct("date", "item"))).alias("g")))
    steps = F.expr("""transform(g, x -> struct(
        array_position(array_distinct(g.date), x.date) AS step, x.item AS item))""")
    return (drives.join(later, "serial_number", "left")
            .select("serial_number", F.col("failed_on").isNotNull().alias("failed"),
                    F.coalesce(steps, F.expr("array()")).alias("gained")))


def frequent_sequences(drives: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Label sequences shown by at least ``min_share`` of the failed drives.

    ``drives`` is the result of ``gained_labels``. Returns ``sequence, length, failed_drives,
    failed_share, healthy_share``; the last is null without drives that never failed.
    """
    lists = storage.checkpoint(
        drives.groupBy("gained").agg(F.count_if("failed").alias("failures"),
                                     F.count_if(~F.col("failed")).alias("others"))
        .withColumn("list", F.monotonically_increasing_id()))
    failed, healthy = lists.agg(F.sum("failures"), F.sum("others")).first()
    least = max(1, math.ceil(min_share * (failed or 0)))
    labels = storage.checkpoint(
        lists.select("list", "failures", "others", F.inline("gained")))
    shown = labels.select("list", "failures", "others", F.col("item").alias("sequence"), "step",
                          F.array("item").alias("labels"))
    following = labels.select("list", F.col("step").alias("next_step"), F.col("item").alias("next"))
    found = []
    while True:
        counts = storage.checkpoint(
            shown.groupBy("sequence").agg(F.first(F.size("labels")).alias("length"),
                                          F.sum("failures").alias("failed_drives"),
                                          F.sum("others").alias("other_drives"))
            .where(F.col("failed_drives") >= least))
        if counts.isEmpty() and found:
            break
        found.append(counts)
        shown = storage.checkpoint(shown.join(counts.select("sequence"), "sequence", "left_semi"))
        shown = (shown.join(following, "list").where("next_step > step")
                 .select("list", "failures", "others",
                         F.concat_ws(" > ", "sequence", "next").alias("sequence"),
                         F.col("next_step").alias("step"),
                         F.concat("labels", F.array("next")).alias("labels")))
    return reduce(DataFrame.unionByName, found).select(
        "sequence", "length", "failed_drives",
        (F.col("failed_drives") / F.lit(float(failed or 1))).alias("failed_share"),
        (F.col("other_drives") / F.lit(float(healthy)) if healthy
         else F.lit(None).cast("double")).alias("healthy_share"))
