"""Column expressions on hand-built values with control characters and NULLs."""

from pyspark.sql import functions as F

from quarry.functions.text import blank_if_null, join_text, split_fields, trim_control, trim_space_tab


def test_trimming(spark):
    # no-break spaces (U+00A0) lie above U+0020 and are kept; plain spaces and controls go
    values = ["\t\x01 a b \r\n", " \t", None, "\u00a0x\u00a0", " y "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(trim_control("s").alias("c"), trim_space_tab("s").alias("t")).collect()
    assert [r.c for r in rows] == ["a b", "", None, "\u00a0x\u00a0", "y"]
    assert [r.t for r in rows] == ["\x01 a b \r\n", "", None, "\u00a0x\u00a0", "y"]


def test_blank_join_and_split(spark):
    df = spark.createDataFrame([("a", None, ""), (None, None, None)], "x string, y string, z string")
    rows = df.select(join_text(["x", "y", "z"], ",").alias("j"),
                     blank_if_null("y").alias("b")).collect()
    assert [r.j for r in rows] == ["a,,", ",,"]
    assert [r.b for r in rows] == ["", ""]
    parts = spark.createDataFrame([("1:  2\t3:",)], "s string").select(
        split_fields("s", ":").alias("p"), F.get(split_fields("s", "[ \t]+"), 5).alias("missing"))
    row = parts.first()
    assert row.p == ["1", "  2\t3", ""] and row.missing is None
