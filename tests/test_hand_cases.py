"""Small hand-made inputs with exact expected answers: age bands, tie rules, dirty rows,
income guards, weapon distance, dictionary lines, CSV quoting and union alignment."""

import pytest

from crimelens.operators.joins import join_null_safe
from crimelens.plans import income, precincts, victims, weapons
from crimelens.sources.mo_codes import parse_mo_codes
from crimelens.sources.tables import union_by_name, union_by_position

INCIDENT = "crm_cd_desc string, vict_age int, date_occ string, area_name string, status_desc string"


def test_age_bands_count(spark):
    rows = [("ARMED, AGGRAVATED ASSAULT", a) for a in (-1, 0, None, 1, 17, 18, 20, 24)]
    rows += [("Aggravated Assault", a) for a in (25, 30, 40, 64, 65)]
    rows += [("SIMPLE ASSAULT", 30), ("AGGRAVATED-ASSAULT", 30), (None, 30)]
    df = spark.createDataFrame(rows, "crm_cd_desc string, vict_age int")
    got = [(r.age_group, r.victim_count) for r in victims.victim_age_groups(df).collect()]
    assert got == [("adults", 4), ("young_adults", 3), ("children", 2), ("elderly", 1)]
    assert [(r.age_group, r.victim_count) for r in victims.victim_age_groups(df, use_udf=True).collect()] == got


def tie_rows(spark):
    spec = {"A": (2, 2), "B": (2, 2), "C": (1, 2), "D": (1, 2), "E": (1, 4), "F": (0, 2)}
    rows = []
    for p, (closed, total) in spec.items():
        rows += [(None, 40, "01/05/2021 12:00:00 AM", p, "Arrest")] * closed
        rows += [(None, 40, "01/05/2021 12:00:00 AM", p, "Invest Cont")] * (total - closed)
    return spark.createDataFrame(rows, INCIDENT)


def test_three_tie_rules(spark):
    df = tie_rows(spark)
    gapped = {r.precinct: r.rank for r in precincts.top_precincts_rank(df).collect()}
    dense = {r.precinct: r.rank for r in precincts.top_precincts_dense(spark, df).collect()}
    strict = {r.precinct: r.rank for r in precincts.top_precincts_strict(df).collect()}
    assert gapped == {"A": 1, "B": 1, "C": 3, "D": 3}
    assert dense == {"A": 1, "B": 1, "C": 2, "D": 2, "E": 3}
    assert strict == {"A": 1, "B": 2, "C": 3}


def test_dirty_rows_under_each_policy(spark):
    rows = [
        ("01/05/2021 12:00:00 AM", "A", "Arrest"),
        ("01/05/2021 12:00:00 AM", "A", None),
        ("01/05/2021 12:00:00 AM", "A", "UNK"),
        ("01/05/2021 12:00:00 AM", " A ", "Invest Cont "),
        ("01/05/2021 12:00:00 AM", None, "UNK"),
        ("01/05/2021 12:00:00 AM", "", "UNK"),
        ("01/05/2021", "A", "UNK"),
        ("n/a", "A", "Arrest"),
    ]
    df = spark.createDataFrame([(None, 40, d, a, s) for d, a, s in rows], INCIDENT)

    def rates(policy):
        return {(r.year, r.precinct): r.closed_case_rate for r in precincts.closed_rates(df, policy).collect()}

    assert rates("keep_all") == {
        (2021, "A"): pytest.approx(200 / 3), (2021, " A "): 100.0, (2021, ""): 0.0, (2021, None): 0.0, (None, "A"): 50.0,
    }
    assert rates("non_null_area") == {
        (2021, "A"): pytest.approx(200 / 3), (2021, " A "): 100.0, (2021, ""): 0.0, (None, "A"): 50.0,
    }
    assert rates("clean") == {(2021, "A"): 25.0}
    assert rates("keep_all")[(2021, "A")] == 66.66666666666666  # divides first, then multiplies


def test_income_guards(spark):
    census = spark.createDataFrame(
        [(90001, 1000, 400), (90002, 300, 200), (90003, 0, 10), (90004, 10, 0), (90005, 100, 50),
         (90006, None, 5), (90007, 10, 5)],
        "zip_code long, total_population long, total_households long",
    )
    inc = spark.createDataFrame(
        [(z, "community", m) for z, m in ((90001, "$50,000"), (90002, "$90,000"), (90003, "$10,000"),
                                          (90004, "$10,000"), (90005, "---"), (90006, "$10,000"), (90008, "$10,000"))],
        "zip_code long, community string, estimated_median_income string",
    )
    assert [tuple(r) for r in income.income_per_capita(census, inc).collect()] == [
        (90002, 60000.0), (90001, 20000.0), (90005, None),
    ]
    assert [tuple(r) for r in income.income_per_capita_top(census, inc).collect()] == [(90002, 60000.0), (90001, 20000.0)]


DICTIONARY = [
    "0100 Suspect used Handgun", "", "   ", "0150", "0160   ", "  0200\tWEAPON shown", "0300   Wore  mask ",
    "0400 Fight had begun",
]


def test_dictionary_lines_parse(spark):
    lines = spark.createDataFrame([(x,) for x in DICTIONARY], "line string")
    assert sorted(tuple(r) for r in parse_mo_codes(lines).collect()) == [
        ("0100", "Suspect used Handgun"), ("0200", "WEAPON shown"), ("0300", "Wore  mask "), ("0400", "Fight had begun"),
    ]


def test_weapon_distance(spark):
    codes = parse_mo_codes(spark.createDataFrame([(x,) for x in DICTIONARY], "line string"))
    stations = spark.createDataFrame(
        [("CENTRAL", 34.0, -118.0), ("Harbor ", 33.0, -118.0), ("NORTH VALLEY", 34.0, -118.0), ("EAST", None, None)],
        "division string, y double, x double",
    )
    rows = [
        ("Central", "0100 0200", 35.0, -118.0),
        (" central ", "0300 0400", 34.0, -118.0),
        ("Central", "0300", 34.0, -118.0),
        ("Central", "01000", 34.0, -118.0),
        ("Central", None, 34.0, -118.0),
        ("Central", "0100", 0.0, 0.0),
        ("Central", "0100", 34.0, 0.0),
        ("Central", "0100", None, -118.0),
        ("Harbor", "0200", 33.0, -117.0),
        ("N Valley", "0100", 34.0, -118.0),
        ("East", "0100", 34.0, -118.0),
    ]
    incidents = spark.createDataFrame(rows, "area_name string, mocodes string, lat double, lon double")
    for job in (weapons.weapon_incident_distance, weapons.weapon_incident_distance_udf):
        got = {r.division: (r.average_distance, r.incident_count) for r in job(incidents, stations, codes).collect()}
        assert got.keys() == {"CENTRAL", "EAST", "Harbor "}
        assert got["CENTRAL"][0] == pytest.approx(55.597463, abs=1e-6) and got["CENTRAL"][1] == 2
        assert got["EAST"] == (None, 1)
        assert got["Harbor "][0] == pytest.approx(93.255561, abs=1e-6) and got["Harbor "][1] == 1


def test_csv_quoting(spark, scratch):
    path = f"{scratch}/h7.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(
            'k,codes,one,note,d,money\n'
            '00501,0100 0200,0100,"say ""hi"", ok",01/05/2020 12:00:00 AM,"$1,200"\n'
            '90001,0300,0300,plain,02/05/2021 01:00:00 PM,"$3,400"\n'
        )
    rows = income.read_delimited(spark, path).collect()
    assert rows[0].k == 501 and rows[0].one == 100
    assert rows[0].note == 'say "hi", ok' and rows[0].money == "$1,200"


def test_union_alignment_and_null_keys(spark):
    a = spark.createDataFrame([("a1", "b1")], "a string, b string")
    b = spark.createDataFrame([("b2", "a2")], "b string, a string")
    assert sorted(r.a for r in union_by_position([a, b]).collect()) == ["a1", "b2"]
    assert sorted(r.a for r in union_by_name([a, b]).collect()) == ["a1", "a2"]
    left = spark.createDataFrame([(1,), (1,), (None,)], "k long")
    right = spark.createDataFrame([(1,), (None,)], "k long")
    assert left.join(right, "k").count() == 2
    assert join_null_safe(left, right, "k").count() == 3
