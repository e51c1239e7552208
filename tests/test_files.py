"""CSV delivery files and samples that do not depend on how the input is split."""
from strataspark.sources.files import read_survey_csv


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    # Made-up deliveries: swapped columns, a missing one, and values of every kind.
    (tmp_path / "a.csv").write_text('EASTING,NORTHING,day,flag,n\n1.5,20,2020-01-01,true,7\n')
    (tmp_path / "b c.csv").write_text('NORTHING,EASTING,day,flag\n30,2.5,2020-01-02,""\n')
    df = read_survey_csv(spark, str(tmp_path))
    assert {f.name: f.dataType.simpleString() for f in df.schema} == {"EASTING": "double", "NORTHING": "bigint", "day": "string", "flag": "string", "n": "bigint"}
    assert sorted((r.EASTING, r.NORTHING, r.flag, r.n) for r in df.collect()) == [(1.5, 20, "true", 7), (2.5, 30, "", None)]


def test_numbers_are_known_by_every_spelling(spark, tmp_path):
    # Made-up columns: numbers in all spellings that are read, and texts that begin like them.
    columns = {"whole": ("+7", "-12"), "wide": ("9223372036854775808", "1"), "spaced": (" 1.5", "2 "), "named": ("nan", "-Infinity"), "inf": ("inf", ".5"), "power": ("1e5", "NaN"), "name": ("North", "inner"), "mixed": ("1.5", "n/a"), "late": ("3", "x4")}
    (tmp_path / "a.csv").write_text("\n".join(",".join(row) for row in (columns, *zip(*columns.values(), strict=True))) + "\n")
    kinds = dict(read_survey_csv(spark, str(tmp_path)).dtypes)
    assert kinds == {"whole": "bigint", "wide": "double", "spaced": "double", "named": "double", "inf": "double", "power": "double", "name": "string", "mixed": "string", "late": "string"}
