"""Orders of labels before failures and bursts of failures."""

import numpy as np
import pytest

from compare import assert_same, duck, rows_of_spark
from rows import snapshot_rows
from smartfleet.operators.bursts import failure_bursts, highest_scores
from smartfleet.operators.sequences import frequent_sequences, gained_labels
from smartfleet.plans import patterns


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_jobs_equal_their_sql(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    found = patterns.failure_bursts(spark, folder)
    assert_same(found.drop("p_value"), duck(folder), patterns.FAILURE_BURST_WINDOWS_SQL)
    assert_same(patterns.failure_sequences(spark, folder), duck(folder),
                patterns.FAILURE_SEQUENCES_SQL)


def test_sequences_follow_the_dates_of_new_labels(spark):
    def drive(name, fails, *values):
        return [{"serial_number": name, "date": day, "smart_5_raw": v5, "smart_197_raw": v197,
                 "failure": int(fails and day == len(values))}
                for day, (v5, v197) in enumerate(values, 1)]
    rows = (drive("A", True, (0, 0), (1, 0), (1, 1)) + drive("B", False, (0, 0), (0, 1), (1, 1))
            + drive("C", False, (0, 0), (1, 1)) + drive("D", False, (1, 1), (1, 1)))
    df = snapshot_rows(spark, rows + rows[:3])
    gained = {r.serial_number: r.gained for r in gained_labels(df).collect()}
    assert gained["D"] == [] and [g.step for g in gained["C"]] == [1, 1]
    five, pending = (g.item for g in gained["A"])
    found = {r.sequence: tuple(r)[1:] for r in frequent_sequences(gained_labels(df)).collect()}
    assert found == {five: (1, 1, 1.0, pytest.approx(2 / 3)),
                     pending: (1, 1, 1.0, pytest.approx(2 / 3)),
                     f"{five} > {pending}": (2, 1, 1.0, 0.0)}
    assert frequent_sequences(gained_labels(df.limit(0))).collect() == []


def test_best_scores_equal_trying_all_windows():
    draw = np.random.default_rng(3)
    drives = draw.integers(0, 9, 40).astype(float)
    failures = draw.multinomial(12, drives / drives.sum(), size=30)
    for row, best in zip(failures, highest_scores(drives, failures)):
        scores = []
        for i in range(40):
            for j in range(i + 1, min(i + 30, 40) + 1):
                c, e = row[i:j].sum(), 12 * drives[i:j].sum() / drives.sum()
                if c > e:
                    rest = 0 if c == 12 else (12 - c) * np.log((12 - c) / (12 - e))
                    scores.append(c * np.log(c / e) + rest)
        assert np.isclose(best, max(scores))


def test_a_burst_is_unlikely_and_an_even_spread_is_not(spark):
    rows = []
    for model, failing in (("burst", {30: 6, 31: 6}), ("even", {d: 1 for d in range(5, 60, 5)})):
        serial = 0
        for day in range(1, 61):
            for _ in range(failing.get(day, 0)):
                serial += 1
                rows.append({"serial_number": f"{model}{serial}", "date": day, "model": model,
                             "failure": 1})
            rows += [{"serial_number": f"{model}-{i}", "date": day, "model": model}
                     for i in range(10)]
    found = {r.model: r for r in failure_bursts(snapshot_rows(spark, rows)).collect()}
    assert found["burst"].failures == 12 and found["burst"].p_value < 0.001
    assert found["even"].p_value > 0.3
    assert rows_of_spark(failure_bursts(snapshot_rows(spark, rows).limit(0))) == []
