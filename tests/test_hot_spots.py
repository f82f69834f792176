import datetime
import math
from collections import Counter, defaultdict

import duckdb
import pytest

from crimelens.plans.expected import adjusted_closed_rates, offense_signatures
from crimelens.plans.hot_spots import HOT_SPOTS_SQL, WEEKLY_SURGES_SQL, hot_spot_cells_job, hot_spots, new_sites, weekly_surge_alerts_job, weekly_surges


def by_sql(base, sql):
    con = duckdb.connect()
    for name in ("crime_reports_2010_2019", "crime_reports_2020_2025"):
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{base}/{name}.parquet')")
    return sorted(con.execute(sql).fetchall())


def same(got, want):
    got = sorted(map(tuple, got))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b, rel=1e-9, abs=1e-9) if None not in b else a == b


def test_hot_spots_and_surges_equal_their_sql(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        got = [(r[0], r[1], r[2], r[3]) for r in hot_spot_cells_job(spark, base).collect()]
        same(got, by_sql(base, HOT_SPOTS_SQL))
    want = by_sql(small_dir, WEEKLY_SURGES_SQL)
    got = sorted(map(tuple, weekly_surge_alerts_job(spark, small_dir).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3:] for r in got] == [pytest.approx(r[3:]) for r in want]


def test_cells_round_the_decimal_value_down(spark):
    rows = [(33.3, -118.4123), (34.0893, -118.4123), (0.0, 5.0), (-118.4, 34.0), (None, 1.0)]
    got = {(r["cell_lat"], r["cell_lon"]): r["z_score"] for r in hot_spots(spark.createDataFrame(rows, "lat double, lon double")).collect()}
    assert got == {(3330, -11842): None, (3408, -11842): None}


def test_surge_after_a_quiet_year(spark):
    monday = datetime.date(2018, 1, 1)
    week = lambda n: (monday + datetime.timedelta(weeks=n, days=n % 7)).strftime("%m/%d/%Y 12:00:00 AM")
    rows = [(1, n, week(n)) for n in range(53)] + [(1, 100, week(52)), (1, 100, week(52)), (2, 200, week(52)), (3, 300, "n/a")]
    got = sorted(map(tuple, weekly_surges(spark.createDataFrame(rows, "area int, dr_no long, date_occ string")).collect()))
    last = monday + datetime.timedelta(weeks=52)
    assert got == [(1, last, 2, 1.0, 0.0), (2, last, 1, 0.0, 0.0)]


def km(a, b, c, d):
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_sites_equal_trying_every_cell(spark):
    places = [(34.001, -118.201, 9), (34.012, -118.201, 4), (34.055, -118.305, 7), (34.3, -118.6, 1), (33.905, -118.0, 5), (34.051, -118.311, 6)]
    rows = [(lat, lon) for lat, lon, n in places for _ in range(n)] + [(0.0, -118.0), (-118.0, 34.0)]
    posts = [(34.0, -118.2), (34.4, -118.4)]
    frame = spark.createDataFrame(rows, "lat double, lon double")
    got = [tuple(r) for r in new_sites(frame, spark.createDataFrame(posts, "y double, x double"), 8).collect()]
    cells = Counter((math.floor(round(lat * 100, 6)) * 10 + 5, math.floor(round(lon * 100, 6)) * 10 + 5) for lat, lon in rows if lat > 0)
    points, want = [(a / 1000, b / 1000, n) for (a, b), n in cells.items()], []
    mean = lambda posts: sum(n * min(km(a, b, *p) for p in posts) for a, b, n in points) / sum(cells.values())
    for step in range(1, 9):
        best = min((round(mean([*posts, (a, b)]), 9), a, b) for a, b, _ in points)
        if best[0] >= round(mean(posts), 9):
            break
        posts.append(best[1:])
        want.append((step, *best[1:], best[0]))
    assert [r[:3] for r in got] == [r[:3] for r in want] and [r[3] for r in got] == pytest.approx([r[3] for r in want])
    assert len(want) == 6
    assert new_sites(frame.limit(0), spark.createDataFrame(posts, "y double, x double")).collect() == []


def test_signature_orders_equal_excess_by_code(spark):
    rows = [(1, "b a  b")] * 3 + [(1, "c")] + [(2, "c a")] * 2 + [(2, "z")] * 2 + [(1, None), (2, " ")]
    codes = spark.createDataFrame([("a", "second"), ("a", "first"), ("a", "first")], "code string, description string")
    got = sorted(map(tuple, offense_signatures(spark.createDataFrame(rows, "crm_cd int, mocodes string"), codes, 2).collect()))
    # Of 8 coded reports, 4 are of each offense; a: 5, b: 3, c: 3, z: 2.
    assert got == [(1, 1, "b", 3, 1.5, []), (1, 2, "a", 3, 2.5, ["first", "second"]), (2, 1, "z", 2, 1.0, []), (2, 2, "c", 2, 1.5, [])]


def test_expected_closures_add_up_to_the_actual_ones(spark):
    rows = [
        ("x/x/2015 a", " A ", 1, "Adult Arrest"), ("x/x/2015", "A", 1, "UNK "), ("x/x/2015", "B", 1, "Other"), ("x/x/2015", "B", 2, "Invest Cont"),
        ("x/x/2016", "B", 2, "UNK"), ("x/x/2016", "C", 2, None), (None, "C", 2, "Other"), ("x/x/2016", " ", 2, "Other"),
    ]
    got = {tuple(r[:2]): tuple(r[2:]) for r in adjusted_closed_rates(spark.createDataFrame(rows, "date_occ string, area_name string, crm_cd int, status_desc string")).collect()}
    assert got[2016, "B"] == (1, 0, 0.0, None)
    assert got[2015, "A"] == pytest.approx((2, 1, 4 / 3, 37.5)) and got[2015, "B"] == pytest.approx((2, 1, 2 / 3, 75.0))
    closed, expected = defaultdict(int), defaultdict(float)
    for (year, _), (_, c, e, _) in got.items():
        closed[year] += c
        expected[year] += e
    assert expected == pytest.approx(closed)
