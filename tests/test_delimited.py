import pytest

from crimelens.sources.delimited import spans_lines
from crimelens.sources.ingest import Source, read_source
from crimelens.sources.undeclared import read_untyped

# Made-up records with commas and quotes inside fields.
PLAIN = 'id,note\n' + '1,"a, ""b"""\n,\n\n2, padded \n' * 500


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


@pytest.mark.parametrize("read", [read_untyped, lambda spark, path: read_source(spark, Source(path, fmt="csv", multiline=True))])
def test_one_large_file_is_shared_among_tasks(spark, scratch, small_splits, read):
    plain = read(spark, write(f"{scratch}/plain.csv", PLAIN))
    broken = read(spark, write(f"{scratch}/broken.csv", PLAIN + '3,"two\nlines"\n'))
    assert plain.rdd.getNumPartitions() > 2 and broken.rdd.getNumPartitions() == 1
    rows = sorted(map(repr, plain.collect()))
    assert len(rows) == 1500
    assert sorted(map(repr, broken.where("note is null or note != 'two\nlines'").collect())) == rows


@pytest.mark.parametrize("text, spans", [
    ('a,b\n1,"x ""y"", z"\n', False), ("a,b\n\n,\n", False), ("", False),
    ('a,b\n1,"x\ny"\n', True), ('a,b\n5" pipe,"x\ny"\n', True), ("a,b\r\n1,2\r\n", True), ("a\n  \n", True),
])
def test_records_over_several_lines_are_noticed(spark, scratch, text, spans):
    assert spans_lines(spark, write(f"{scratch}/t.csv", text)) is spans
