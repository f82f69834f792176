"""Leads, releases, recovered positions, forecasts and repeat addresses against plain Python answers."""

import datetime
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from crimelens.plans.outlook import late_report_nowcast, weekly_forecast
from crimelens.plans.places import recovered_locations
from crimelens.plans.release import TRAITS, public_release
from crimelens.sources.storage import stored
from crimelens.sources.tables import CRIME_SCHEMA, crime_reports
from crimelens.streaming.incidents import crime_stream
from crimelens.streaming.repeats import repeat_addresses_so_far, run_repeat_addresses, spells

DAY = datetime.date(2019, 1, 1)


def reports(spark, rows):
    """Report rows with the given fields; all others are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in CRIME_SCHEMA) for r in rows], CRIME_SCHEMA)


def text(day):
    return day.strftime("%m/%d/%Y 12:00:00 AM")


def monday(day):
    return day - datetime.timedelta(days=day.weekday())


def test_public_release(spark):
    rng = random.Random(3)
    rows = [
        dict(
            dr_no=n, area=rng.randint(1, 3), vict_age=rng.choice([None, 5, 30, 30, 70]), vict_sex=rng.choice(["M", " m", "F", "-", None]),
            vict_descent=rng.choice(["H", "B", "", "X"]), crm_cd=n, date_occ=rng.choice(["bad", text(DAY), text(DAY), "02/03/2020 01:00:00 PM"]),
        )
        for n in range(250)
    ] + [dict(dr_no=900 + n, area=9, crm_cd=900 + n) for n in range(4)]
    age = {None: "unknown", 5: "children", 30: "adults", 70: "elderly"}
    code = lambda v: (v or "").strip().upper().replace("-", "") or "X"
    left = {}
    for r in rows:
        when = r.get("date_occ", "bad")
        year, month = (None, None) if when == "bad" else (int(when[6:10]), int(when[:2]))
        left[r["crm_cd"]] = [r["area"], year, age[r.get("vict_age")], code(r.get("vict_sex")), code(r.get("vict_descent")), month]
    expected = set()
    for level in range(1, 6):
        shown = {k: tuple(v[: 7 - level]) for k, v in left.items()}
        sizes = Counter(shown.values())
        for k, v in shown.items():
            if sizes[v] >= 5:
                expected.add((*v, *[None] * (level - 1), k, level))
                del left[k]
    out = public_release(reports(spark, rows)).collect()
    assert {tuple(r[c] for c in (*TRAITS, "crm_cd", "level")) for r in out} == expected and len(out) == len(expected)
    assert left.keys() >= {900, 901, 902, 903} and len({r["level"] for r in out}) > 2


def test_traits_are_derived_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = reports(spark, [dict(dr_no=n, area=None if n % 2 else 1, crm_cd=n) for n in range(60)])
    assert public_release(rows.mapInArrow(count, rows.schema)).count() == 60 == seen.value


def test_recovered_locations(spark):
    at = lambda n, lat, lon, where=None, area=1, district=7: dict(dr_no=n, lat=lat, lon=lon, location=where, area=area, rpt_dist_no=district)
    rows = [
        at(1, 34.0, -118.0, "1 Main  ST"), at(2, 34.0, -118.0, " 1 MAIN ST "), at(3, 33.0, -117.0, "1 MAIN ST"), at(4, -118.5, 34.5, "2 OAK"),
        at(5, 34.25, -118.25, "2 OAK"), at(6, 0.0, 0.0, "1 main\tst"), at(7, None, -118.0, "2 oak"), at(8, 0.0, -118.0, "1 MAIN ST", area=2),
        at(9, None, None, " "), at(10, None, None, None, district=8), at(11, 35.0, -119.0, " ", district=9), at(11, 35.0, -119.0, " ", district=9),
        at(12, 0.0, 0.0, " ", district=9),
    ]
    got = {r["dr_no"]: tuple(r)[1:] for r in recovered_locations(reports(spark, rows)).collect()}
    assert recovered_locations(reports(spark, rows)).count() == len(rows)
    assert got[4] == (34.5, -118.5, "given") and got[6] == (34.0, -118.0, "address") and got[7] == (34.25, -118.25, "address")
    middle = (pytest.approx(sum([34, 34, 33, 34.5, 34.25]) / 5), pytest.approx(-sum([118, 118, 117, 118.5, 118.25]) / 5), "district")
    assert got[8] == middle and got[9] == middle
    assert got[10] == (None, None, "none") and got[12] == (35.0, -119.0, "district")


def test_late_report_nowcast(spark):
    rng = random.Random(8)
    month = lambda n: datetime.date(2018 + n // 12, n % 12 + 1, 10)
    pairs = [(rng.randint(0, 14), rng.choice([0, 0, 0, 1, 2, 5, -1])) for _ in range(300)]
    pairs = [(m, m + d, n) for n, (m, d) in enumerate(pairs) if 2 <= m + d <= 14 and m != 6]
    rows = [dict(dr_no=n, date_occ=text(month(m)), date_rptd=text(month(r))) for m, r, n in pairs]
    rows += rows[:40] + [rows[0] | {"date_rptd": text(month(14))}, dict(dr_no=1, date_occ="x", date_rptd=text(month(30)))]
    pairs.append((pairs[0][0], 14, pairs[0][2]))
    first, last = min(r for _, r, _ in pairs), max(r for _, r, _ in pairs)
    filed = lambda m, d: len({n for occ, rep, n in pairs if occ == m and 0 <= rep - occ <= d})
    expected = {}
    for m in {m for m, r, _ in pairs if first <= m <= r}:
        value = Fraction(filed(m, last - m))
        for d in range(last - m, last - first):
            below = sum(filed(k, d) for k in range(first, last - d))
            value *= Fraction(sum(filed(k, d + 1) for k in range(first, last - d)), below) if below else 1
        expected[month(m).replace(day=1)] = (filed(m, last - m), pytest.approx(float(value)))
    got = {r["month"]: (r["reported_count"], r["expected_count"]) for r in late_report_nowcast(reports(spark, rows)).collect()}
    assert got == expected and all(e >= n for n, e in got.values())
    assert late_report_nowcast(reports(spark, [dict(dr_no=1)])).count() == 0


def forecast_errors(rows, out):
    """Root mean squared errors of the forecast and of its two plain rivals: last year's mean and last year's week."""
    start = min(r["week_start"] for r in out)
    known = defaultdict(set)
    for area, number, occurred, reported in rows:
        if occurred < start and reported < start:
            known[area, monday(occurred)].add(number)
    week = lambda area, at: len(known.get((area, at), ()))
    back = lambda at, n: at - datetime.timedelta(weeks=n)
    mean = {r["area"]: sum(week(r["area"], back(start, n)) for n in range(1, 53)) / 52 for r in out}
    error = lambda guess: math.sqrt(sum((guess(r) - r["actual_count"]) ** 2 for r in out) / len(out))
    return error(lambda r: r["forecast_count"]), error(lambda r: mean[r["area"]]), error(lambda r: week(r["area"], back(r["week_start"], 52)))


def test_weekly_forecast(spark):
    rng = random.Random(2)
    days = [DAY + datetime.timedelta(days=n) for n in range(3 * 365)]
    made = [(area, d) for area in (1, 2) for d in days for _ in range(int(area * 2 + 1.5 * math.sin(d.timetuple().tm_yday / 58)) + rng.randint(0, 1))]
    rows = [dict(dr_no=n, area=a, date_occ=text(d), date_rptd=text(d + datetime.timedelta(days=rng.choice([0, 0, 40])))) for n, (a, d) in enumerate(made)]
    rows += rows[-50:] + [dict(dr_no=10**6, area=3, date_occ=text(days[-1]), date_rptd=text(days[-1]))]
    out = weekly_forecast(reports(spark, rows)).collect()
    # The last day, 30 December 2021, is a Thursday: the last full week starts on the 20th.
    weeks = sorted({r["week_start"] for r in out})
    assert weeks[-1] == datetime.date(2021, 12, 20) and len(weeks) == 13 and len(out) == 26
    actual = Counter((a, monday(d)) for a, d in made)
    assert all(r["actual_count"] == actual[r["area"], r["week_start"]] and r["forecast_count"] >= 0 for r in out)
    # What is reported later must not change a forecast.
    early = [r for r in rows if datetime.datetime.strptime(r["date_rptd"][:10], "%m/%d/%Y").date() < weeks[0]]
    again = weekly_forecast(reports(spark, early + [dict(dr_no=1, area=3, date_occ=text(days[-1]), date_rptd=text(days[-1]))])).collect()
    key = lambda r: (r["area"], r["week_start"])
    assert {key(r): r["forecast_count"] for r in again} == {key(r): r["forecast_count"] for r in out}
    assert weekly_forecast(reports(spark, [])).count() == 0


def test_weekly_forecast_errs_no_more_than_plain_rivals(spark, small_dir):
    table = crime_reports(spark, small_dir)
    read = lambda s: datetime.datetime.strptime(s[:10], "%m/%d/%Y").date()
    dated = table.where("try_to_date(date_occ, 'MM/dd/yyyy hh:mm:ss a') is not null and try_to_date(date_rptd, 'MM/dd/yyyy hh:mm:ss a') is not null")
    rows = [(r[0], r[1], read(r[2]), read(r[3])) for r in dated.select("area", "dr_no", "date_occ", "date_rptd").collect()]
    mine, *rivals = forecast_errors(rows, weekly_forecast(table).collect())
    assert mine <= 1.05 * min(rivals)


def test_repeat_addresses(spark, scratch):
    day = lambda n: DAY + datetime.timedelta(days=n)
    row = lambda n, where, at: dict(dr_no=n, location=where, date_occ=text(day(at)))
    arrivals = [
        [row(1, "1 Main  St", 0), row(2, "1 MAIN ST", 30), row(3, "1 MAIN ST", 90), row(4, "1 MAIN ST", 100), row(5, "2 OAK", 0), row(5, "2 OAK", 3)],
        [row(6, " 1 main st", 60), row(7, "3 ELM", 0), row(8, "3 ELM", 31), row(1, "1 Main  St", 0), row(9, " ", 1), row(10, None, 1)],
        [row(11, "2 oak", 33), row(12, "2 OAK", 64), dict(dr_no=13, location="2 OAK", date_occ="bad")],
    ]
    found = []
    for rows in arrivals:
        reports(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = crime_stream(spark, {"all": f"{scratch}/in"}, max_files_per_trigger=1)
        found.append(sorted(map(tuple, run_repeat_addresses(stream, f"{scratch}/out").collect())))
    assert found[0] == [("1 MAIN ST", day(0), day(30), 2), ("1 MAIN ST", day(90), day(100), 2)]
    assert found[1] == [("1 MAIN ST", day(0), day(100), 5)]
    assert found[2] == [("1 MAIN ST", day(0), day(100), 5), ("2 OAK", day(0), day(33), 2)]
    run_repeat_addresses(crime_stream(spark, {"all": f"{scratch}/in"}), f"{scratch}/out")
    assert sorted(map(tuple, repeat_addresses_so_far(spark, f"{scratch}/out").collect())) == found[2]


def test_more_sightings_make_more_tasks(spark):
    rows = [(f"{n % 7} OAK", DAY + datetime.timedelta(days=n % 200), n) for n in range(1000)]
    sightings = spark.createDataFrame(rows, "address string, day date, dr_no long")
    found = spells(sightings, rows_at_once=30)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert {line.rsplit(", ", 1)[1] for line in plan.splitlines() if "RepartitionByExpression" in line} == {"34"}
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, spells(sightings).collect()))
