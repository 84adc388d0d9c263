"""Threshold learning jobs: from failure-row readings to a bin table the itemizers accept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smartfleet import storage
from smartfleet.layout import DEFAULT_ATTRIBUTES
from smartfleet.operators import kmeans as KM
from smartfleet.sources import writers
from smartfleet.sources.tables import read_snapshot_table

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rows' mined readings as one long list of positive values."""
    return KM.attribute_values(read_snapshot_table(spark, folder))


def attribute_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted histogram of the values per attribute, with each value's rank."""
    return KM.histogram(KM.attribute_values(read_snapshot_table(spark, folder))).select(
        "attribute", "value", "weight", "rank", "distinct_values")


def _stages(spark: SparkSession, folder: str):
    hist = KM.prepare_histogram(read_snapshot_table(spark, folder))
    one = KM.first_stage(hist)
    two = KM.second_stage(hist, one)
    hist.unpersist()
    return one, two


def first_stage_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five one-dimensional centres per attribute."""
    hist = KM.prepare_histogram(read_snapshot_table(spark, folder))
    one = KM.first_stage(hist)
    hist.unpersist()
    return spark.createDataFrame(KM.centres_rows(one), KM.CENTRES_SCHEMA)


def second_stage_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Centres that split each attribute's lowest first-stage cluster, with the cutoff."""
    one, two = _stages(spark, folder)
    cut = KM.cutoffs(one)
    rows = [(a, i, c, s, cut.get(a)) for a, i, c, s in KM.centres_rows(two)]
    schema = T.StructType(KM.CENTRES_SCHEMA.fields + [T.StructField("cutoff", T.LongType())])
    return spark.createDataFrame(rows, schema)


def midpoint_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Cut points between adjacent second-stage centres."""
    _, two = _stages(spark, folder)
    rows = [(a, i + 1, c) for a in sorted(two)
            for i, c in enumerate(KM.midpoint_cuts(sorted(two[a].rounded)))]
    return spark.createDataFrame(rows, "attribute string, cut_index int, cut bigint")


def learn_bins_table(df: DataFrame) -> DataFrame:
    """The bin table learned from ``df``'s failure rows (default, deterministic method)."""
    hist = KM.prepare_histogram(df)
    one = KM.first_stage(hist)
    two = KM.second_stage(hist, one)
    hist.unpersist()
    return KM.bins_frame(df.sparkSession, KM.bins_from_centres(two))


def learn_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Learn up to five bins per attribute; stores the table where the miners read it."""
    table = learn_bins_table(read_snapshot_table(spark, folder))
    path = writers.write_versioned(table, storage.store_dir(spark, "bins", folder))
    return spark.read.parquet(path)


def learn_bins_mllib(spark: SparkSession, folder: str) -> DataFrame:
    """The two-stage bin table with ``pyspark.ml`` k-means for each stage."""
    hist = KM.prepare_histogram(read_snapshot_table(spark, folder))
    attrs = [r["attribute"] for r in hist.select("attribute").distinct().collect()]
    one = KM.mllib_stage(hist, {a: None for a in attrs})
    two = KM.mllib_stage(hist, KM.cutoffs(one))
    hist.unpersist()
    return KM.bins_frame(spark, KM.bins_from_centres(two))


def approx_attribute_quantiles(spark: SparkSession, folder: str,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of each attribute's failure-row values."""
    values = KM.attribute_values(read_snapshot_table(spark, folder))
    q = values.groupBy("attribute").agg(
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"),
                         F.col("q").alias("value"))
    return q.select("attribute", F.inline(pairs)).select(
        "attribute", F.col("p").cast("double"), F.col("value").cast("long"))


# What the jobs return, stated in SQL over the snapshot table.
ATTRIBUTE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{a.label}' AS attribute, '{a.column}' AS \"column\", "
    f"coalesce({a.column}, 0) AS value FROM smart_daily "
    f"WHERE failure = 1 AND coalesce({a.column}, 0) >= 1" for a in DEFAULT_ATTRIBUTES)
ATTRIBUTE_HISTOGRAM_SQL = f"""
SELECT attribute, value, count(*) AS weight,
       row_number() OVER (PARTITION BY attribute ORDER BY value) - 1 AS rank,
       count(*) OVER (PARTITION BY attribute) AS distinct_values
FROM ({ATTRIBUTE_VALUES_SQL}) GROUP BY attribute, value
"""
