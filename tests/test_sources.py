"""Ingest: dictionary parsing, delimited text round trip, declared schemas, reruns."""

import glob
import os

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from crimelens.sources.ingest import Source, default_manifest, ingest_crime_csv, ingest_mo_codes, ingest_tables
from crimelens.sources.mo_codes import line_outcome, parse_mo_codes, validate_mo_dictionary
from crimelens.sources.tables import CRIME_SCHEMA, crime_reports, table_path


def write_text(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_dictionary_lines(spark):
    # Made-up dictionary lines with the usual defects.
    lines = [
        "CODE DESCRIPTION",
        "0100 Suspect used a handgun",
        "  0200\tVictim was threatened  ",
        "0300",
        "",
        "   ",
        "0100 Suspect used a handgun",
        "0400 Suspect used a weapon",
        "0400 SUSPECT HAD A WEAPON",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    pairs = sorted((r.code, r.description) for r in parse_mo_codes(df).collect())
    assert pairs == [
        ("0100", "Suspect used a handgun"),
        ("0100", "Suspect used a handgun"),  # repeats stay
        ("0200", "Victim was threatened  "),  # trailing space stays with the description
        ("0400", "SUSPECT HAD A WEAPON"),
        ("0400", "Suspect used a weapon"),
        ("CODE", "DESCRIPTION"),
    ]
    outcomes = {r.outcome: r.lines for r in validate_mo_dictionary(df).collect()}
    assert outcomes == {"parsed": 6, "code_only": 1, "blank": 2}
    assert line_outcome(df).count() == len(lines)


def test_dictionary_from_text_file_is_stored_with_required_fields(spark, scratch):
    path = write_text(f"{scratch}/raw/mo_codes.txt", "0100 Handgun\n\n0300\n 0500  Knife or other weapon\n")
    stored = ingest_mo_codes(spark, Source(path, fmt="text"), f"{scratch}/out/mo_codes.parquet")
    assert sorted(stored.collect()) == [("0100", "Handgun"), ("0500", "Knife or other weapon")]
    # Spark reads every Parquet column back as nullable; the file itself declares both required.
    footer = pq.read_schema(next(glob.iglob(f"{scratch}/out/mo_codes.parquet/*.parquet")))
    assert [(f.name, f.nullable) for f in footer] == [("code", False), ("description", False)]


def test_crime_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up crime rows: quotes and commas inside fields, padding, empty text and NULLs.
    header = ",".join(f.name for f in CRIME_SCHEMA.fields)
    rows = [
        '1,01/01/2020 12:00:00 AM,01/01/2020 12:00:00 AM,1200,1,"Harborview ",101,230,'
        '"ASSAULT WITH DEADLY WEAPON, AGGRAVATED ASSAULT",0416  0334,34,M,H,101,STREET,,\\N,IC,'
        '"Invest Cont","100 ""MAIN"" ST                          ",\\N,34.05,-118.25',
        '2,01/02/2020 12:00:00 AM,\\N,1300,2,\\N,201,510,VEHICLE - STOLEN,\\N,0,X,-,101,STREET,\\N,\\N,AA,'
        '"Adult Arrest","",\\N,0.0,0.0',
    ]
    for name in ("crime_reports_2010_2019", "crime_reports_2020_2025"):
        write_text(f"{scratch}/csv/{name}.csv/part-0.csv", header + "\n" + "\n".join(rows) + "\n")
    got = ingest_crime_csv(spark, f"{scratch}/csv", f"{scratch}/curated").orderBy("extract", "dr_no").collect()
    assert len(got) == 4
    first, second = got[0], got[1]
    assert first.area_name == "Harborview "
    assert first.crm_cd_desc == "ASSAULT WITH DEADLY WEAPON, AGGRAVATED ASSAULT"
    assert first.mocodes == "0416  0334"
    assert first.location == '100 "MAIN" ST' + " " * 26
    assert first.lat == 34.05 and first.vict_age == 34
    assert second.date_occ is None and second.area_name is None and second.mocodes is None
    assert second.location == ""
    stored = crime_reports(spark, f"{scratch}/curated")
    assert [f.name for f in stored.schema.fields] == [f.name for f in CRIME_SCHEMA.fields]


def test_ingest_all_replaces_earlier_output(spark, small_dir, scratch):
    manifest = default_manifest(small_dir)
    first = {r.table: r.rows for r in ingest_tables(spark, manifest, f"{scratch}/curated").collect()}
    again = {r.table: r.rows for r in ingest_tables(spark, manifest, f"{scratch}/curated").collect()}
    assert first == again
    raw = spark.read.parquet(table_path(small_dir, "crime_reports_2010_2019")).count()
    assert first["crime_reports_2010_2019"] == raw
    codes = spark.read.parquet(table_path(f"{scratch}/curated", "mo_code_lines"))
    assert codes.columns == ["code", "description"]
    assert codes.where(F.col("code") == "").count() == 0


def test_rewritten_single_file_is_read_with_its_new_schema(spark, scratch):
    import time

    import pyarrow as pa

    from crimelens.sources.tables import read_parquet

    path = f"{scratch}/one.parquet"
    pq.write_table(pa.table({"k": pa.array([1, 2], pa.int64())}), path)
    assert dict(read_parquet(spark, path).dtypes) == {"k": "bigint"}
    assert dict(read_parquet(spark, path).dtypes) == {"k": "bigint"}  # second read reuses the stored schema
    time.sleep(1.1)
    pq.write_table(pa.table({"k": pa.array(["x", "yy", "zzz"]), "v": pa.array([1.0, 2.0, 3.0])}), path)
    df = read_parquet(spark, path)
    assert dict(df.dtypes) == {"k": "string", "v": "double"}
    assert sorted(r.k for r in df.collect()) == ["x", "yy", "zzz"]
