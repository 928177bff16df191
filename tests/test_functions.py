"""Column expressions: parsing, coordinates and text."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from climstar.functions.coordinates import coordinate_fault, signed_coordinate
from climstar.functions.text import replace_invalid_utf8
from climstar.sources.csv import read_csv_typed

MEASURES = [("12.5", True, 12.5), ("-3", True, -3.0), ("", True, None), (None, True, None),
            ("NaN", True, float("nan")), ("nan", False, None), ("n/a", False, None),
            ("--", False, None), ("0,4", False, None), (" 1.0", False, None), ("1.", False, None),
            ("+1", False, None)]
DATES = [("1901-03-01", True), ("1899-02-30", False), ("1901/03/01", False), ("18xx-06-01", False),
         ("1901-3-01", False), (None, False), ("2000-02-29", True), ("1900-02-29", False)]


def test_coordinates_and_faults(spark):
    cases = [("10.50N", "latitude", "10.50", None), ("5.00S", "latitude", "-5.00", None),
             ("12.3n", "latitude", None, "ending"), ("45.0", "longitude", None, "ending"),
             ("20.25E", "latitude", "20.25", "axis"), (" 48.18N", "latitude", " 48.18", "body"),
             ("95.00N", "latitude", "95.00", "range"), ("190.0W", "longitude", "-190.0", "range"),
             ("", "latitude", None, "ending"), (None, "longitude", None, "ending")]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    for text, axis, signed, fault in cases:
        row = (df.where(F.col("t").eqNullSafe(F.lit(text)))
               .select(signed_coordinate("t").alias("s"), coordinate_fault("t", axis).alias("f")).first())
        assert (row.s, row.f) == (signed, fault), text


def test_invalid_utf8_is_replaced(spark):
    df = spark.createDataFrame([(bytearray(b"ab\xffc"),), (bytearray(b"ok"),)], "b binary")
    rows = df.select(replace_invalid_utf8(F.col("b").cast("string")).alias("s")).collect()
    assert [r.s for r in rows] == ["ab?c", "ok"]


def test_typed_csv_read_drops_malformed_lines_at_full_width(spark, tmp_path):
    path = tmp_path / "feed.csv"
    # Made-up lines for the test; lines 3 to 6 are malformed on purpose.
    path.write_text("w,x,y,z\n1,1743-11-01,1.5,a\n2,1743-12-01,,a\n3,bad,1.0,a\n4,1744-01-01,abc,a\n"
                    "5,1744-02-01,1.0\n6,1744-03-01,1.0,a,extra\n7,1744-04-01,2.0,\n8,1744-05-01,NaN,a\n")
    df = read_csv_typed(spark, str(path), "i int, d timestamp, v double, k string",
                        str(tmp_path / "staged"))
    assert sorted(r.i for r in df.collect()) == [1, 2, 7, 8]
    assert df.select("i").count() == 4
