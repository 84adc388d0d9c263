"""Learning value bins per attribute with two-stage one-dimensional k-means.

The values of all attributes are reduced to one weighted histogram
``(attribute, value, weight, rank)`` (``rank`` is the 0-based position among the
attribute's distinct values), which is checkpointed and kept in memory. Every Lloyd
round over all attributes is then a single ``groupBy().agg()`` over that histogram;
only the centres (at most k per attribute) reach the driver.

The deterministic start takes, for an attribute with ``m`` distinct values, the values at
ranks ``((2j + 1) * m) div (2k)`` for ``j < k``, without repeats. A value joins the nearest
centre, ties going to the lower one; a centre becomes the exact weighted mean of its
values; empty clusters vanish; rounds stop when no centre moves or after ``max_iter``.
Final centres are rounded half up.

Stage two reclusters, per attribute, the values ``<= (c0 + c1) div 2`` of the two lowest
rounded stage-one centres (all values when stage one has one centre), splitting the
lowest cluster into finer ones. Adjacent stage-two centres give the cuts ``(a + b) div 2``.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smartfleet import storage
from smartfleet.functions.sql import text
from smartfleet.functions.items import bin_table
from smartfleet.layout import DEFAULT_ATTRIBUTES, Attribute, Bin
from smartfleet.operators.cohorts import failure_records
from smartfleet.operators.ranking import positions

K = 5
MAX_ITER = 20


def attribute_values(df: DataFrame, attributes=DEFAULT_ATTRIBUTES) -> DataFrame:
    """``(attribute, column, value)`` for every failure row and attribute with value >= 1.

    A missing reading is read as 0 and so gives no row.
    """
    entries = F.array(*[
        F.struct(F.lit(a.label).alias("attribute"), F.lit(a.column).alias("column"),
                 F.coalesce(F.col(a.column), F.lit(0)).cast("long").alias("value"))
        for a in attributes])
    return failure_records(df).select(F.inline(entries)).where(F.col("value") >= 1)


def histogram(values: DataFrame) -> DataFrame:
    """``(attribute, value, weight, rank, distinct_values)``, one row per distinct value.

    The counts are checkpointed before they are ranked, so the values are read once.
    """
    h = storage.checkpoint(
        values.groupBy("attribute", "value").agg(F.count("*").alias("weight")))
    ranked = positions(h, "attribute", [F.col("value").asc()], name="rank")
    distinct = h.groupBy("attribute").agg(F.count("*").alias("distinct_values"))
    return ranked.join(F.broadcast(distinct), "attribute")


def seed_ranks(m: int, k: int = K) -> list[int]:
    return sorted({((2 * j + 1) * m) // (2 * k) for j in range(k)})


def round_half_up(x: float) -> int:
    return int(Decimal(x).quantize(Decimal(1), rounding=ROUND_HALF_UP))


@dataclass
class Clusters:
    """One attribute's clustering: unrounded centres ascending and their value counts."""

    centres: list[float]
    sizes: list[int]

    @property
    def rounded(self) -> list[int]:
        return [round_half_up(c) for c in self.centres]


# Index of the nearest centre; array_position finds the first minimum, so ties go lower.
_NEAREST = "CAST(array_position(_d, array_min(_d)) - 1 AS INT)"


def _centres_map(centres_by_attr: dict[str, list[float]]) -> str:
    """The centres as one map literal (at most k doubles per attribute).

    Constant folding turns it into a single literal that generated code reads by
    reference, so every round reuses the same compiled code.
    """
    entries = [f"{text(a)}, array(" + ", ".join(f"CAST({float(c)!r} AS DOUBLE)" for c in cs) + ")"
               for a, cs in centres_by_attr.items()]
    return "map(" + ", ".join(entries) + ")"


def _lloyd_round(hist: DataFrame, centres_by_attr: dict[str, list[float]]):
    """One assignment and update over all attributes: one aggregation job."""
    distances = (f"transform(element_at({_centres_map(centres_by_attr)}, attribute), "
                 "c -> abs(CAST(value AS DOUBLE) - c))")
    assigned = (hist.where(F.col("attribute").isin(list(centres_by_attr)))
                .select("attribute", "value", "weight", F.expr(distances).alias("_d"))
                .select("attribute", "value", "weight", F.expr(_NEAREST).alias("cluster")))
    rows = (assigned.groupBy("attribute", "cluster")
            .agg(F.sum((F.col("value").cast("decimal(38,0)")
                        * F.col("weight").cast("decimal(38,0)"))).alias("s"),
                 F.sum("weight").alias("w"))
            .collect())
    out: dict[str, list[tuple[int, float, int]]] = {}
    for r in rows:
        out.setdefault(r["attribute"], []).append(
            (r["cluster"], float(r["s"]) / float(r["w"]), int(r["w"])))
    return {a: Clusters([c for _, c, _ in sorted(v)], [w for _, _, w in sorted(v)])
            for a, v in out.items()}


def _within(limits: dict[str, int | None]):
    """Rows of the listed attributes, each capped at its limit (None: no cap)."""
    parts = []
    for attr, limit in limits.items():
        c = f"attribute = {text(attr)}"
        if limit is not None:
            c += f" AND value <= {int(limit)}"
        parts.append(f"({c})")
    return F.expr(" OR ".join(parts) if parts else "false")


def seeds(hist: DataFrame, limits: dict[str, int | None], k: int = K) -> dict[str, list[float]]:
    """Starting centres per attribute, from the distinct values at the seed ranks.

    ``limits`` caps each attribute's values (inclusive); None means all values. Because a
    cap keeps a prefix of the sorted distinct values, the ranks stay valid.
    """
    if not limits:
        return {}
    counts = {r["attribute"]: r["m"] for r in
              hist.where(_within(limits)).groupBy("attribute").agg(F.count("*").alias("m")).collect()}
    wanted = [(a, r) for a, m in counts.items() for r in seed_ranks(m, k)]
    if not wanted:
        return {}
    picks = " OR ".join(f"(attribute = {text(a)} AND rank = {r})" for a, r in wanted)
    rows = hist.where(F.expr(picks)).select("attribute", "value").collect()
    out: dict[str, list[float]] = {}
    for r in rows:
        out.setdefault(r["attribute"], []).append(float(r["value"]))
    return {a: sorted(v) for a, v in out.items()}


def lloyd(hist: DataFrame, start: dict[str, list[float]], limits: dict[str, int | None],
          max_iter: int | None = MAX_ITER) -> dict[str, Clusters]:
    """Run Lloyd rounds for all attributes at once until no centre moves.

    With ``max_iter`` None there is no other end: each round lowers the summed squared
    distance, so the rounds cannot repeat.
    """
    data = hist.where(_within(limits))
    result: dict[str, Clusters] = {}
    active = {a: list(c) for a, c in start.items()}
    rounds = 0
    while active and (max_iter is None or rounds < max_iter):
        rounds += 1
        updated = _lloyd_round(data, active)
        still = {}
        for a, cl in updated.items():
            result[a] = cl
            if cl.centres != active[a]:
                still[a] = cl.centres
        active = still
    return result


def prepare_histogram(df: DataFrame, attributes=DEFAULT_ATTRIBUTES) -> DataFrame:
    hist = storage.checkpoint(histogram(attribute_values(df, attributes)))
    return hist.persist(StorageLevel.MEMORY_AND_DISK)


def first_stage(hist: DataFrame, k: int = K, max_iter: int = MAX_ITER) -> dict[str, Clusters]:
    attrs = [r["attribute"] for r in hist.select("attribute").distinct().collect()]
    limits = {a: None for a in attrs}
    return lloyd(hist, seeds(hist, limits, k), limits, max_iter)


def cutoffs(stage_one: dict[str, Clusters]) -> dict[str, int | None]:
    out = {}
    for a, cl in stage_one.items():
        r = cl.rounded
        out[a] = (r[0] + r[1]) // 2 if len(r) > 1 else None
    return out


def second_stage(hist: DataFrame, stage_one: dict[str, Clusters], k: int = K,
                 max_iter: int = MAX_ITER) -> dict[str, Clusters]:
    limits = cutoffs(stage_one)
    return lloyd(hist, seeds(hist, limits, k), limits, max_iter)


def midpoint_cuts(centres: list[int]) -> list[int]:
    return [(a + b) // 2 for a, b in zip(centres, centres[1:])]


def bins_from_centres(stage_two: dict[str, Clusters],
                      attributes=DEFAULT_ATTRIBUTES) -> list[Bin]:
    by_label: dict[str, Attribute] = {a.label: a for a in attributes}
    out = []
    for label in sorted(stage_two):
        cuts = midpoint_cuts(sorted(stage_two[label].rounded))
        bounds = [1] + cuts
        for b, lower in enumerate(bounds):
            upper = cuts[b] if b < len(cuts) else None
            out.append(Bin(label, by_label[label].column, b, f"{label}_{b}", lower, upper))
    return out


CENTRES_SCHEMA = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("center", T.LongType()),
    T.StructField("size", T.LongType()),
])


def centres_rows(stages: dict[str, Clusters]) -> list[tuple]:
    rows = []
    for a in sorted(stages):
        cl = stages[a]
        pairs = sorted(zip(cl.rounded, cl.sizes))
        rows += [(a, i, c, s) for i, (c, s) in enumerate(pairs)]
    return rows


def bins_frame(spark, bins: list[Bin]) -> DataFrame:
    return bin_table(spark, bins)


def mllib_stage(hist: DataFrame, limits: dict[str, int | None], k: int = K,
                seed: int = 7, max_iter: int = MAX_ITER) -> dict[str, Clusters]:
    """One stage with ``pyspark.ml`` k-means per attribute, then Lloyd rounds to a fixed point.

    The library's k-means|| start suits very large cohorts but may stop before
    convergence; the polishing rounds (same assignment rule as above) end at a fixed
    point where every value is nearest to its own centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    start: dict[str, list[float]] = {}
    for attr, limit in sorted(limits.items()):
        data = hist.where(_within({attr: limit})).select(
            array_to_vector(F.array(F.col("value").cast("double"))).alias("features"),
            F.col("weight").cast("double").alias("weight"))
        m = data.count()
        if m == 0:
            continue
        if m == 1:
            start[attr] = [float(hist.where(_within({attr: limit})).first()["value"])]
            continue
        model = KMeans(k=min(k, m), seed=seed, maxIter=max_iter, weightCol="weight",
                       tol=0.0).fit(data)
        start[attr] = sorted({float(c[0]) for c in model.clusterCenters()})
    return lloyd(hist, start, {a: limits[a] for a in start}, None)
