"""Days on which a model's failures pile up, and how likely chance alone piles them up so.

Drives and failures are first counted per model and day; all else works on those few rows.
Every stretch of days between two days with failures is scored by its likelihood ratio
against failures spread evenly over drive-days. To judge a model's best score, its failures
are spread over its drive-days at random many times, in rounds that Spark deals to tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smartfleet import storage

LONGEST = 30
ROUNDS, DRAWS = 20, 500


def model_days(df: DataFrame) -> DataFrame:
    """``model, date, drives, failures``: distinct drives per model and day.

    A drive counts up to the day of its first failure, by its largest model name that day.
    """
    days = df.groupBy("serial_number", "date").agg(
        F.max("model").alias("model"), F.coalesce(F.bool_or(F.col("failure") == 1), F.lit(False))
        .alias("failed"))
    first = (days.where("failed").groupBy("serial_number").agg(F.min("date").alias("failed_on")))
    return (days.join(first, "serial_number", "left").where("failed_on IS NULL OR date <= failed_on")
            .groupBy("model", "date").agg(F.count("*").alias("drives"),
                                          F.count_if("failed").alias("failures")))


def scored_windows(days: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Windows of up to ``longest`` dates with more failures than expected, with their score.

    Sums from a model's first date on are numbered per model; a window is the difference of
    two of them.
    """
    upto = Window.partitionBy("model").orderBy("date")
    whole = Window.partitionBy("model")
    sums = days.select("model", "date", "drives", "failures",
                       F.sum("drives").over(upto).alias("n"), F.sum("failures").over(upto).alias("c"),
                       F.sum("drives").over(whole).alias("all_n"),
                       F.sum("failures").over(whole).alias("all_c")).where("failures > 0")
    ends = sums.select("model", F.col("date").alias("last_date"), F.col("n").alias("last_n"),
                       F.col("c").alias("last_c"))
    windows = (sums.join(ends, "model")
               .where(F.datediff("last_date", "date").between(0, longest - 1))
               .select("model", F.col("date").alias("first_date"), "last_date", "all_c",
                       F.expr("last_c - c + failures").alias("failures"),
                       F.expr("all_c * (last_n - n + drives) / all_n").alias("expected")))
    outside = "all_c - failures"
    return windows.where("failures > expected").withColumn("score", F.expr(
        f"failures * ln(failures / expected) + if({outside} = 0, 0, "
        f"({outside}) * ln(({outside}) / (all_c - expected)))"))


def highest_scores(drives: np.ndarray, failures: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The best window score of each row of ``failures``, given ``drives``, both by date."""
    total = failures[0].sum()
    sums = np.pad(np.cumsum(failures, axis=1), ((0, 0), (1, 0)))
    around = np.concatenate([[0], np.cumsum(drives)])
    best = np.full(len(failures), -np.inf)
    for length in range(1, min(longest, len(drives)) + 1):
        c = sums[:, length:] - sums[:, :-length]
        expected = np.broadcast_to(total * (around[length:] - around[:-length]) / around[-1], c.shape)
        draw, at = np.nonzero(c > expected)
        inside, expected = c[draw, at], expected[draw, at]
        outside = total - inside
        score = inside * np.log(inside / expected)
        more = outside > 0
        score[more] += outside[more] * np.log(outside[more] / (total - expected[more]))
        np.maximum.at(best, draw, score)
    return best


def _as_high(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for r in batch.itertuples():
            drives = np.zeros(r.days[-1]["day"] - r.days[0]["day"] + 1)
            for d in r.days:
                drives[d["day"] - r.days[0]["day"]] = d["drives"]
            chance = np.random.default_rng(zlib.crc32(f"{r.model} {r.draw}".encode()))
            spread = chance.multinomial(r.failures, drives / drives.sum(), size=DRAWS)
            found.append(int((highest_scores(drives, spread) >= r.score - 1e-9).sum()))
        yield pd.DataFrame({"model": batch["model"], "as_high": found})


def failure_bursts(df: DataFrame) -> DataFrame:
    """Each model's window with the highest score, and its ``p_value``.

    The p-value is the share of 10,000 random spreads that reach the score; its standard error
    is at most 0.005. Models without failures, or without a window above expectation, are left
    out.
    """
    days = storage.checkpoint(model_days(df))
    order = F.struct("score", (-F.unix_date("first_date")).alias("early"),
                     (-F.unix_date("last_date")).alias("short"), "first_date", "last_date",
                     "failures", "expected")
    best = storage.checkpoint(scored_windows(days).groupBy("model").agg(F.max(order).alias("b"))
                              .select("model", "b.*"))
    by_day = days.groupBy("model").agg(
        F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "drives")))
        .alias("days"), F.sum("failures").alias("failures"))
    draws = (by_day.join(best.select("model", "score"), "model")
             .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(ROUNDS)))))
    reached = (draws.repartition("model", "draw")
               .mapInPandas(_as_high, "model string, as_high long")
               .groupBy("model").agg((F.sum("as_high") / (ROUNDS * DRAWS)).alias("p_value")))
    return best.join(reached, "model").select(
        "model", "first_date", "last_date", "failures", "expected", "score", "p_value")
