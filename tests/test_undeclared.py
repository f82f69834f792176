import pytest

from crimelens.sources.undeclared import FIRST_ROWS, inferred_types, ingest_undeclared, store_typed

# Made-up file: commas, quotes and line breaks in fields, a column of spaces, one that is empty, and values at the edges of each type.
TEXT = '''id,big,real,code,spaces,none,note
1,2147483648,1,0100,   ,,"a, b"
-2147483648,,-.5e3,,,,"say ""hi""
twice"
,7,45.0,0200,,, padded
'''


def test_types_follow_the_values(spark, scratch):
    (path := f"{scratch}/raw.csv") and open(path, "w").write(TEXT)
    for _ in range(2):
        got = [tuple(r) for r in ingest_undeclared(spark, {"t": path}, scratch).orderBy("position").collect()]
    assert got == [
        ("t", "id", 1, "int", 2), ("t", "big", 2, "bigint", 2), ("t", "real", 3, "double", 3), ("t", "code", 4, "int", 2),
        ("t", "spaces", 5, "string", 1), ("t", "none", 6, "string", 0), ("t", "note", 7, "string", 3),
    ]
    rows = {r["id"]: tuple(r)[1:] for r in spark.read.parquet(f"{scratch}/t.parquet").collect()}
    assert rows == {
        1: (2147483648, 1.0, 100, "   ", None, "a, b"),
        -2147483648: (None, -500.0, None, None, None, 'say "hi"\ntwice'),
        None: (7, 45.0, 200, None, None, " padded"),
    }


@pytest.mark.parametrize("last, kind, value", [("7", "int", 7), ("2147483648", "bigint", 2147483648), ("7.5", "double", 7.5), ("x", "string", "x")])
def test_types_follow_later_rows_too(spark, scratch, last, kind, value):
    with open(path := f"{scratch}/raw.csv", "w") as f:
        f.write("n,late\n" + "0100,\n" * 2 * FIRST_ROWS + f"{last},{last}\n")
    found = ingest_undeclared(spark, {"t": path}, scratch).orderBy("position").collect()
    # The first rows show no value of the second column.
    assert [(r["type"], r["filled_rows"]) for r in found] == [(kind, 2 * FIRST_ROWS + 1), (kind, 1)]
    stored = spark.read.parquet(f"{scratch}/t.parquet")
    assert [k for _, k in stored.dtypes] == [kind, kind] and stored.count() == 2 * FIRST_ROWS + 1
    assert stored.where("late is not null").first()["late"] == value
    assert stored.where("late is null").distinct().first()["n"] == ("0100" if kind == "string" else 100)


def test_rows_are_parsed_once_if_the_first_ones_tell_the_types(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 40_000, 1, 8).selectExpr("cast(id as string) n", "'' none")
    counted = rows.mapInArrow(count, rows.schema)
    assert store_typed(counted, f"{scratch}/t") == {"n": ("int", 40_000), "none": ("string", 0)} == inferred_types(rows)
    # All rows once, and those of one task for the first look.
    assert seen.value <= 40_000 + 5_000


def test_a_table_without_rows_has_text_columns(spark, scratch):
    with open(path := f"{scratch}/raw.csv", "w") as f:
        f.write("a,b\n")
    assert [tuple(r) for r in ingest_undeclared(spark, {"t": path}, scratch).orderBy("position").collect()] == [("t", "a", 1, "string", 0), ("t", "b", 2, "string", 0)]
    assert spark.read.parquet(f"{scratch}/t.parquet").count() == 0
