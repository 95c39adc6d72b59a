import datetime as dt
import random

from hitcount.operators import daily_sketches
from hitcount.operators.concurrency import peaks_by_hour

T0 = dt.datetime(2024, 3, 1, 10)
S = dt.timedelta(seconds=1)


def test_peaks_match_brute_force(spark):
    """Made-up visits: of one moment, touching each other, across hours, and with a missing end."""
    rng = random.Random(3)
    visits = [(T0 + a * S, T0 + (a + d) * S) for a, d in
              ((rng.randrange(12_000), rng.choice((0, 60, 1800, 9000))) for _ in range(120))]
    visits += [(T0 + 90_000 * S, T0 + 90_060 * S), (T0 + 90_060 * S, T0 + 90_070 * S), (T0 + 97_200 * S, T0 + 97_200 * S)]
    rows = visits + [(T0, None), (None, T0), (T0 + S, T0)]
    got = {tuple(r) for r in peaks_by_hour(spark.createDataFrame(rows, "first_ts timestamp, last_ts timestamp")).collect()}
    want = set()
    for h in range(48):
        start, end = T0 + h * 3600 * S, T0 + (h + 1) * 3600 * S
        moments = sorted({max(a, start) for a, b in visits if a < end and b >= start})
        if moments:
            opened = [sum(a <= t <= b for a, b in visits) for t in moments]
            want.add((start, max(opened), moments[opened.index(max(opened))]))
    assert got == want
    assert peaks_by_hour(spark.createDataFrame([], "first_ts timestamp, last_ts timestamp")).collect() == []


def test_visitors_of_any_range(spark, tmp_path):
    """Made-up hits of visitors who come back on other days; one day is then replaced."""
    folder = str(tmp_path / "days")
    rng = random.Random(4)
    seen = {day: {f"10.0.{rng.randrange(30)}.{rng.randrange(200)}" for _ in range(n)} for day, n in
            {1: 3000, 2: 1, 4: 2500, 9: 800}.items()}

    def store(days):
        rows = [(a, T0 + dt.timedelta(days=d - 1)) for d in days for a in seen[d]] * 2 + [("10.9.9.9", None)]
        daily_sketches.store_days(spark.createDataFrame(rows, "remote_addr string, ts timestamp"), folder)

    def check():
        days = daily_sketches.read_days(spark, folder)
        found = {(r.first_day.day, r.last_day.day): r.visitors for r in daily_sketches.visitors_of_all_ranges(days).collect()}
        assert sorted(found) == [(a, b) for a in sorted(seen) for b in sorted(seen) if a <= b]
        for (a, b), n in found.items():
            exact = len(set().union(*(v for d, v in seen.items() if a <= d <= b)))
            assert abs(n - exact) <= max(1, 0.05 * exact)
            assert daily_sketches.visitors_between(days, dt.date(2024, 3, a), dt.date(2024, 3, b)) == n
        assert daily_sketches.visitors_between(days, dt.date(2024, 3, 5), dt.date(2024, 3, 8)) == 0

    store(seen)
    check()
    seen[4] = {"10.0.0.1", "10.99.0.1"}
    store([4])
    check()
