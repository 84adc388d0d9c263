"""Two-stage one-dimensional k-means, against hand-worked values and a plain-Python version."""

import math
from decimal import Decimal

from smartfleet.operators import kmeans as KM
from smartfleet.plans.thresholds import learn_bins_table

from rows import snapshot_rows


def _failures(spark, column, values):
    return snapshot_rows(spark, [{"serial_number": f"S{i}", "date": 1, "failure": 1, column: v}
                                 for i, v in enumerate(values)])


def plain_kmeans(values, k=5, max_iter=20):
    """Plain-Python statement of the clustering rule, for comparison."""
    distinct = sorted(set(values))
    m = len(distinct)
    centres = [float(distinct[r]) for r in sorted({((2 * j + 1) * m) // (2 * k) for j in range(k)})]
    sizes = []
    for _ in range(max_iter):
        groups = {}
        for v in values:
            d = [abs(float(v) - c) for c in centres]
            groups.setdefault(d.index(min(d)), []).append(v)
        new = [float(sum(Decimal(x) for x in groups[i])) / len(groups[i]) for i in sorted(groups)]
        sizes = [len(groups[i]) for i in sorted(groups)]
        if new == centres:
            break
        centres = new
    return centres, sizes


def half_up(x):
    return int(math.floor(x + 0.5))


def test_hand_worked_two_stages(spark):
    values = [10, 20, 30, 40, 50] + [b + i for b in (100000, 200000, 300000, 400000)
                                     for i in range(5)]
    hist = KM.prepare_histogram(_failures(spark, "smart_9_raw", values))
    one = KM.first_stage(hist)["HOURS"]
    assert one.rounded == [30, 100002, 200002, 300002, 400002]
    assert KM.cutoffs({"HOURS": one}) == {"HOURS": 50016}
    two = KM.second_stage(hist, {"HOURS": one})["HOURS"]
    assert two.rounded == [10, 20, 30, 40, 50]
    assert KM.midpoint_cuts(two.rounded) == [15, 25, 35, 45]


def test_constant_attribute_gives_one_unbounded_bin_and_empty_gives_none(spark):
    df = _failures(spark, "smart_4_raw", [7, 7, 7, 0, None])
    bins = {(r.attribute, r.bin): (r.lower, r.upper) for r in learn_bins_table(df).collect()}
    assert bins == {("S&S", 0): (1, None)}


def test_matches_plain_python_on_real_failure_values(spark, data_dir):
    from smartfleet.sources.tables import read_snapshot_table
    df = read_snapshot_table(spark, f"{data_dir}/sf0.01")
    hist = KM.prepare_histogram(df)
    one = KM.first_stage(hist)
    values = {}
    for r in KM.attribute_values(df).collect():
        values.setdefault(r.attribute, []).append(r.value)
    for attr, vals in values.items():
        centres, sizes = plain_kmeans(vals)
        assert [half_up(c) for c in centres] == one[attr].rounded
        assert sizes == one[attr].sizes
    two = KM.second_stage(hist, one)
    for attr, vals in values.items():
        cut = KM.cutoffs(one)[attr]
        sub = [v for v in vals if cut is None or v <= cut]
        centres, _ = plain_kmeans(sub)
        assert [half_up(c) for c in centres] == two[attr].rounded


def test_library_kmeans_reaches_a_fixed_point(spark, data_dir):
    from smartfleet.sources.tables import read_snapshot_table
    df = read_snapshot_table(spark, f"{data_dir}/sf0.01")
    hist = KM.prepare_histogram(df)
    attrs = [r.attribute for r in hist.select("attribute").distinct().collect()]
    one = KM.mllib_stage(hist, {a: None for a in attrs})
    values = {}
    for r in KM.attribute_values(df).collect():
        values.setdefault(r.attribute, []).append(r.value)
    for attr, cl in one.items():
        assert len(cl.centres) <= 5
        groups = {}
        for v in values[attr]:
            d = [abs(v - c) for c in cl.centres]
            groups.setdefault(d.index(min(d)), []).append(v)
        for i, c in enumerate(cl.centres):
            mean = sum(groups[i]) / len(groups[i])
            assert abs(mean - c) <= 1e-6 * max(1.0, abs(mean))


def test_cuts_never_decrease(spark, data_dir):
    from smartfleet.sources.tables import read_snapshot_table
    table = learn_bins_table(read_snapshot_table(spark, f"{data_dir}/odd")).collect()
    by_attr = {}
    for r in table:
        by_attr.setdefault(r.attribute, []).append((r.bin, r.lower, r.upper))
    for attr, bins in by_attr.items():
        bins.sort()
        assert bins[0][1] == 1 and bins[-1][2] is None
        for (_, lo, up), (_, nlo, _) in zip(bins, bins[1:]):
            assert lo <= up == nlo


def test_learned_bins_are_stored_and_used_for_mining(spark, data_dir):
    from smartfleet import storage
    from smartfleet.functions.items import items
    from smartfleet.operators import cohorts as C
    from smartfleet.operators.itemsets import frequent_itemsets
    from smartfleet.plans.mining import learned_bin_itemsets, stored_bins
    from smartfleet.sources.tables import read_snapshot_table
    folder = f"{data_dir}/sf0.01"
    got = {(r.cohort, r.itemset): r.freq for r in learned_bin_itemsets(spark, folder).collect()}
    assert storage.latest_version(spark, storage.store_dir(spark, "bins", folder)) is not None
    bins = stored_bins(spark, folder)
    df = read_snapshot_table(spark, folder)
    want = {}
    for name, rows in (("FAILED", C.failed_cohort(df)), ("HEALTHY", C.healthy_latest(df))):
        for r in frequent_itemsets(rows.select(items(bins)), 0.4).collect():
            want[(name, r.itemset)] = r.freq
    assert got == want


def test_threshold_jobs_agree_with_the_plain_rule(spark, data_dir):
    from smartfleet.plans import thresholds
    folder = f"{data_dir}/sf0.01"
    values = {}
    for r in thresholds.attribute_values(spark, folder).collect():
        values.setdefault(r.attribute, []).append(r.value)
    one, two, cuts = set(), set(), set()
    for a, vals in values.items():
        centres, sizes = plain_kmeans(vals)
        low = [half_up(c) for c in centres]
        one |= {(a, i, c, n) for i, (c, n) in enumerate(zip(low, sizes))}
        cutoff = (low[0] + low[1]) // 2 if len(low) > 1 else None
        centres, sizes = plain_kmeans([v for v in vals if cutoff is None or v <= cutoff])
        fine = [half_up(c) for c in centres]
        two |= {(a, i, c, n, cutoff) for i, (c, n) in enumerate(zip(fine, sizes))}
        cuts |= {(a, i + 1, (x + y) // 2) for i, (x, y) in enumerate(zip(fine, fine[1:]))}
    first = thresholds.first_stage_centres(spark, folder)
    assert first.columns == ["attribute", "cluster", "center", "size"]
    assert set(map(tuple, first.collect())) == one
    second = thresholds.second_stage_centres(spark, folder)
    assert second.columns == ["attribute", "cluster", "center", "size", "cutoff"]
    assert set(map(tuple, second.collect())) == two
    found = thresholds.midpoint_cuts(spark, folder)
    assert found.columns == ["attribute", "cut_index", "cut"]
    assert set(map(tuple, found.collect())) == cuts


def test_library_bins_cover_all_values_without_gaps(spark, data_dir):
    from smartfleet.plans import thresholds
    table = thresholds.learn_bins_mllib(spark, f"{data_dir}/sf0.01")
    assert table.columns == ["attribute", "column", "bin", "item", "lower", "upper"]
    by_attribute = {}
    for r in table.collect():
        assert r.item == f"{r.attribute}_{r.bin}"
        by_attribute.setdefault(r.attribute, []).append((r.bin, r.lower, r.upper))
    for bins in by_attribute.values():
        bins.sort()
        assert len(bins) <= 5 and bins[0][1] == 1 and bins[-1][2] is None
        assert all(a[2] == b[1] for a, b in zip(bins, bins[1:]))


def test_trend_with_learned_bins_matches_sql(spark, data_dir):
    from compare import assert_same, duck
    from smartfleet.plans import mining, trend
    from smartfleet.plans import sql_fragments as Q
    folder = f"{data_dir}/sf0.01"
    got = trend.learned_bin_trend(spark, folder)
    items = Q.items_expr(bins=mining.stored_bins(spark, folder))
    assert_same(got, duck(folder), trend.ITEMSET_TREND_SQL.replace(Q.ITEMS, items))
