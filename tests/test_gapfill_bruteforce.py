"""Gap fill against a direct Python statement of the rule, over random series spanning months."""

import datetime as dt
import random

from martforge.operators.gapfill import forward_fill, gap_fill


def expected(rows, backward):
    out = []
    dated = [(d, v) for d, v in rows if d is not None]
    for d, v in rows:
        if d is None or v is not None:
            out.append((d, v))
            continue
        before = [(dd, vv) for dd, vv in dated if dd <= d and vv is not None]
        fill = max(before)[1] if before else None
        if fill is None and backward:
            after = [(dd, vv) for dd, vv in dated if dd >= d and vv is not None]
            fill = min(after)[1] if after else None
        out.append((d, fill))
    return sorted(out, key=lambda r: (r[0] is None, r[0] or dt.date.min, r[1] is None, r[1] or 0))


def test_fill_matches_rule(spark):
    rng = random.Random(7)
    for _ in range(4):
        start = dt.date(2021, 1, 1)
        days = sorted(rng.sample(range(400), 60))
        rows = [(start + dt.timedelta(days=k), None if rng.random() < 0.5 else float(k)) for k in days]
        rows += [(None, 1.5), (None, None)]
        df = spark.createDataFrame(rows, "date date, dcoilwtico double")
        for fn, backward in ((forward_fill, False), (gap_fill, True)):
            got = sorted(((r.date, r.dcoilwtico) for r in fn(df, "date", "dcoilwtico").collect()),
                         key=lambda r: (r[0] is None, r[0] or dt.date.min, r[1] is None, r[1] or 0))
            assert got == expected(rows, backward)


def test_fill_twice_equals_once(spark):
    rows = [(dt.date(2021, 1, 1) + dt.timedelta(days=k), None if k % 3 else float(k)) for k in range(90)]
    df = spark.createDataFrame(rows, "date date, dcoilwtico double")
    once = gap_fill(df, "date", "dcoilwtico")
    twice = gap_fill(once, "date", "dcoilwtico")
    assert sorted(once.collect()) == sorted(twice.collect())
