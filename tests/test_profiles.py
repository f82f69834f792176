"""Report delay and victim profile per division on hand-made rows."""

from crimelens.plans.profiles import report_delay_by_area, victim_profile_by_area

COLUMNS = "area int, date_rptd string, date_occ string, vict_sex string, vict_descent string"


def test_report_delay(spark):
    rows = [
        (1, "03/10/2020 12:00:00 AM", "03/01/2020 12:00:00 AM", "M", "H"),
        (1, "03/10/2020 12:00:00 AM", "01/01/2020 12:00:00 AM", "F", "W"),  # 69 days: late
        (1, "03/10/2020 12:00:00 AM", "03/15/2020 12:00:00 AM", "X", "-"),  # reported before it occurred
        (1, "03/10/2020 12:00:00 AM", "n/a", None, " "),  # counted, but not dated
        (2, "01/05/2021 12:00:00 AM", "01/05/2021 12:00:00 AM", " m ", "b"),
    ]
    df = spark.createDataFrame(rows, COLUMNS)
    got = {(r.area, r.report_year): r for r in report_delay_by_area(df).collect()}
    a = got[(1, 2020)]
    assert (a.rows, a.dated_rows, a.max_delay_days, a.late_rows, a.reported_before_occurred) == (4, 3, 69, 1, 1)
    assert abs(a.mean_delay_days - (9 + 69 - 5) / 3) < 1e-12
    b = got[(2, 2021)]
    assert (b.rows, b.dated_rows, b.mean_delay_days, b.late_rows) == (1, 1, 0.0, 0)

    profile = {(r.area, r.victim_sex, r.victim_descent): r.victim_count for r in victim_profile_by_area(df).collect()}
    assert profile == {
        (1, "M", "H"): 1, (1, "F", "W"): 1, (1, "unknown", "unknown"): 2, (2, "M", "B"): 1,
    }


def test_closed_rate_by_offense_and_hours(spark):
    from crimelens.plans.profiles import closed_rate_by_offense, incidents_by_hour

    rows = [
        (1, 230, "01/05/2021 12:00:00 AM", "Adult Arrest", 1200),
        (1, 230, "01/06/2021 12:00:00 AM", "Invest Cont", 1230),
        (1, 230, "01/06/2021 12:00:00 AM", None, 5),  # NULL status counts as closed
        (2, 510, "n/a", "UNK", 2359),
        (2, 510, "02/01/2021 12:00:00 AM", "UNK ", 2400),  # not a time of day
        (2, 510, "02/01/2021 12:00:00 AM", "UNK", 1075),  # minutes above 59
    ]
    df = spark.createDataFrame(rows, "area int, crm_cd int, date_occ string, status_desc string, time_occ int")
    rates = {(r.year, r.crm_cd): (r.total_cases, r.closed_cases, r.closed_case_rate)
             for r in closed_rate_by_offense(df).collect()}
    assert rates[(2021, 230)][:2] == (3, 2) and abs(rates[(2021, 230)][2] - 200 / 3) < 1e-12
    assert rates[(None, 510)] == (1, 0, 0.0)
    assert rates[(2021, 510)] == (2, 1, 50.0)  # the padded status is not an open status
    hours = {(r.area, r.hour): (r.incident_count, r.exact_noon) for r in incidents_by_hour(df).collect()}
    assert hours == {(1, 12): (2, 1), (1, 0): (1, 0), (2, 23): (1, 0), (2, None): (2, 0)}
