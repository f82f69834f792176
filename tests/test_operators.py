"""Join, ranking and rate operators on hand-made tables."""

from pyspark.sql import functions as F

from crimelens.operators.joins import (
    broadcast_if_small,
    fits,
    join_null_safe,
    join_on_normalized_name,
    semi_join_codes,
    with_code_matches,
)
from crimelens.operators.ranking import rank_within, top_k_per_group
from crimelens.operators.rates import percent, rate_by_group


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_methods_on_ties(spark):
    df = spark.createDataFrame(
        [(2019, "A", 90.0), (2019, "B", 90.0), (2019, "C", 80.0), (2019, "D", 70.0), (2020, "A", 10.0)],
        "year int, precinct string, rate double",
    )
    order = [F.desc("rate")]
    got = {}
    for method in ("rank", "dense_rank", "row_number"):
        rows = rank_within(df, ["year"], order, method, "r", tiebreak=[F.col("precinct")]).collect()
        got[method] = {(r.year, r.precinct): r.r for r in rows}
    assert [got["rank"][(2019, p)] for p in "ABCD"] == [1, 1, 3, 4]
    assert [got["dense_rank"][(2019, p)] for p in "ABCD"] == [1, 1, 2, 3]
    assert [got["row_number"][(2019, p)] for p in "ABCD"] == [1, 2, 3, 4]
    assert got["rank"][(2020, "A")] == 1


def test_top_k_keeps_ties_and_limits_per_group(spark):
    df = spark.createDataFrame(
        [(1, "A", 9.0), (1, "B", 9.0), (1, "C", 9.0), (1, "D", 9.0), (1, "E", 1.0), (2, "A", 5.0)],
        "g int, name string, v double",
    )
    ranked = top_k_per_group(df, ["g"], [F.desc("v")], 3, "rank")
    assert ranked.where("g = 1").count() == 4  # four-way tie at rank 1, nothing dropped
    positions = top_k_per_group(df, ["g"], [F.desc("v")], 3, "row_number", tiebreak=[F.col("name")])
    assert sorted(r.name for r in positions.where("g = 1").collect()) == ["A", "B", "C"]
    assert "WindowGroupLimit" in plan_of(positions)


def test_rate_by_group_and_percent(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", 1), ("b", 0)], "k string, f int")
    got = {r.k: (r.total_cases, r.closed_cases, r.closed_case_rate) for r in rate_by_group(df, ["k"], "f").collect()}
    assert got["a"][0:2] == (3, 2) and abs(got["a"][2] - 200 / 3) < 1e-12
    assert got["b"] == (1, 0, 0.0)
    zero = spark.range(1).select(percent(F.lit(0), F.lit(0)).alias("p")).first().p
    assert zero is None


def test_code_semi_join_never_duplicates_and_both_paths_agree(spark):
    rows = spark.createDataFrame(
        [
            (1, "0100 0200 0100"),  # two weapon tokens, one of them twice: kept once
            (2, "0300"),
            (3, None),
            (4, ""),
            (5, "01000 100"),  # look-alike tokens are not codes
            (6, "\t0200  "),
            (7, "0300\u00a00100\u3000"),  # no-break and ideographic spaces separate codes too
            (8, "0300\u20280200"),
        ],
        "id int, codes string",
    )
    codes = spark.createDataFrame([("0100",), ("0200",), ("0200",), (None,)], "code string")
    inline = with_code_matches(rows, "codes", codes).orderBy("id").collect()
    shuffled = with_code_matches(rows, "codes", codes, inline_limit=0).orderBy("id").collect()
    assert [(r.id, r.matched_codes) for r in inline] == [(1, 2), (2, 0), (3, 0), (4, 0), (5, 0), (6, 1), (7, 1), (8, 1)]
    assert [(r.id, r.matched_codes) for r in shuffled] == [(r.id, r.matched_codes) for r in inline]
    kept = semi_join_codes(rows, "codes", codes)
    assert sorted(r.id for r in kept.collect()) == [1, 6, 7, 8]
    shuffled_kept = semi_join_codes(rows, "codes", codes, inline_limit=0)
    assert sorted(r.id for r in shuffled_kept.collect()) == [1, 6, 7, 8]


def test_normalized_name_join_counts_listed_twice_division(spark):
    incidents = spark.createDataFrame(
        [(1, "Harborview"), (2, " harborview "), (3, "Harbor"), (4, None), (5, "\tHarborview")],
        "id int, area_name string",
    )
    stations = spark.createDataFrame([("HARBORVIEW",), ("Harborview ",), ("Eastgate",)], "division string")
    joined = join_on_normalized_name(incidents, stations, "area_name", "division")
    got = sorted((r.id, r.division) for r in joined.collect())
    assert got == [(1, "HARBORVIEW"), (1, "Harborview "), (2, "HARBORVIEW"), (2, "Harborview ")]
    assert "BroadcastHashJoin" in plan_of(joined)


def test_broadcast_only_below_checked_size(spark):
    small = spark.range(10)
    assert fits(small, 10) and not fits(small, 9)
    big = spark.range(50)
    joined = spark.range(100).join(broadcast_if_small(big, max_rows=10), "id")
    assert joined.count() == 50


def test_null_safe_join(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "zip_code long, l string")
    right = spark.createDataFrame([(1, "x"), (None, "y"), (None, "z"), (3, "w")], "zip_code long, r string")
    got = sorted(join_null_safe(left, right, "zip_code").collect(), key=lambda r: (str(r.zip_code), r.r))
    assert [(r.zip_code, r.l, r.r) for r in got] == [(1, "a", "x"), (None, "b", "y"), (None, "b", "z")]
    plain = left.join(right, "zip_code")
    assert plain.count() == 1
