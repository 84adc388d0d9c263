"""Failure risk scores on stored data, and on drives whose errors announce their failure."""

from smartfleet import storage
from smartfleet.operators.risk import attribute_separation, risk_scores, train_risk, weekly_states
from smartfleet.plans.risk import failure_risk_scores

from rows import day, snapshot_rows


def _area(rows, value):
    failed = [value(r) for r in rows if r.failed]
    alive = [value(r) for r in rows if not r.failed]
    wins = sum((f > a) + (f == a) / 2 for f in failed for a in alive)
    return wins / (len(failed) * len(alive))


def test_scores_rank_drives_with_rising_errors_first(spark):
    rows = []
    for d in range(40):  # every fourth drive fails, a week after its errors rise
        fails = 15 + d % 20 if d % 4 == 0 else None
        rows += [{"serial_number": f"D{d}", "date": n, "failure": int(n == fails),
                  "smart_5_raw": 100 if fails and n > fails - 8 else None}
                 for n in range(1, (fails or 36) + 1)]
    df = snapshot_rows(spark, rows)
    states = weekly_states(df, day(22))
    got = risk_scores(states.where("date = '2023-01-22'"),
                      train_risk(states.where("date < '2023-01-22'"))).collect()
    assert {r.serial_number for r in got if r.failed} == {"D8", "D12", "D28", "D32"}
    assert len(got) == 36 and _area(got, lambda r: r.score) == 1.0


def test_stored_data_scores_every_running_drive_and_keeps_the_model(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = failure_risk_scores(spark, folder).collect()
    assert len({r.serial_number for r in got}) == len(got) > 0
    assert all(0 <= r.score <= 1 for r in got)
    assert storage.exists(spark, storage.store_dir(spark, "risk_model", folder))


def test_separation_counts_ties_half(spark):
    df = snapshot_rows(spark, [
        {"serial_number": f"F{v}", "date": 1, "failure": 1, "smart_5_raw": v} for v in (1, 5, 5)]
        + [{"serial_number": f"H{i}", "date": 2, "smart_5_raw": v}
           for i, v in enumerate((1, 5, 0, None))])
    got = {r.column: r for r in attribute_separation(df).collect()}
    assert len(got) == 45 and got["smart_9_raw"].separation is None
    assert abs(got["smart_5_raw"].separation - (1.5 + 2.5 + 2.5) / 9) < 1e-12
