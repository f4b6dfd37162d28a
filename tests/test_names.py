from pyspark.sql import functions as F

from tablesync.functions.names import name_parts, split_name_text
from tablesync.functions.versions import format_watermark, parse_watermark


def split(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    return {r["n"]: (r["p"]["server"], r["p"]["database"], r["p"]["schema"], r["p"]["table"])
            for r in df.select("n", name_parts(F.col("n")).alias("p")).collect()}


def test_bracketed_parts_with_escapes_and_dots(spark):
    got = split(spark, ["S.D.[dbo].[a.b]]c]", "db..t", "dbo.t", "[replica].[dbo].[mail_log]", "t"])
    assert got["S.D.[dbo].[a.b]]c]"] == ("S", "D", "dbo", "a.b]c")
    assert got["db..t"] == (None, "db", None, "t")
    assert got["dbo.t"] == (None, "replica", "dbo", "t")
    assert got["[replica].[dbo].[mail_log]"] == (None, "replica", "dbo", "mail_log")
    assert got["t"] == (None, "replica", None, "t")


def test_null_name_takes_default_database(spark):
    df = spark.createDataFrame([(None,)], "n string").select(name_parts(F.col("n")).alias("p"))
    row = df.collect()[0]["p"]
    assert (row["server"], row["database"], row["schema"], row["table"]) == (None, "replica", None, None)


def test_watermark_text_round_trip():
    assert parse_watermark("0x00000000005E1757") == 6_166_359
    assert format_watermark(6_166_359) == "0x00000000005E1757"
    assert parse_watermark("0xFFFFFFFFFFFFFFFF") == (1 << 64) - 1
    assert parse_watermark(None) is None


def test_driver_side_split_agrees_with_the_column_expression(spark):
    names = ["S.D.[dbo].[a.b]]c]", "db..t", "dbo.t", "[replica].[dbo].[mail_log]", "t", "a.b.c.d.e", "[x]",
             "[replica_00_00].[crm].[audit_trail_0000142.v2]]x]", None]
    by_column = split(spark, [n for n in names if n is not None])
    for n in names:
        got = split_name_text(n)
        if n is not None:
            assert (got["server"], got["database"], got["schema"], got["table"]) == by_column[n]
    assert split_name_text(None) == {"server": None, "database": "replica", "schema": None, "table": None}
