from tablesync.operators.drift import accept_drift, schema_drift

CATALOG = ("database string, server string, schema_name string, table_name string, column_name string, "
           "data_type string, ordinal int, is_computed boolean, is_key boolean, is_identity boolean")
CONTROL = ("target_table string, use_incremental boolean, source_table string, last_copy_at timestamp_ntz, "
           "watermark string, is_ok boolean, message string, source_count bigint, target_count bigint, "
           "last_count_at timestamp_ntz")
IGNORE = "database_pair string, source_table string, source_col string, target_table string, target_col string"


def catalog(spark, extra=()):
    src = [("shop", "remote", "dbo", "a", c, "int", i, False, False, False) for i, c in enumerate(["id", "x", "y"])]
    src += [("shop", "remote", "dbo", "b", "id", "int", 0, False, False, False)]
    tgt = [("replica", None, "dbo", "a", "ID", "int", 0, False, False, False),
           ("replica", None, "dbo", "a", "x", "bigint", 1, False, False, False),
           ("replica", None, "dbo", "a", "z", "int", 2, False, False, False),
           ("replica", None, "dbo", "c", "id", "int", 0, False, False, False)]
    return spark.createDataFrame(src + tgt + list(extra), CATALOG)


def test_drift_fixture_then_accept(spark):
    control = spark.createDataFrame([("[replica].[dbo].[a]", True, "[remote].[shop].[dbo].[a]",
                                      None, None, True, None, None, None, None)], CONTROL)
    ignore = spark.createDataFrame([], IGNORE)
    got = [tuple(r) for r in schema_drift(control, catalog(spark), ignore).collect()]
    pair = ".replica <= remote.shop"
    assert sorted(got, key=str) == sorted([(pair, "dbo.a", "y", None, None), (pair, None, None, "dbo.a", "z"),
                                           (pair, "dbo.b", None, None, None), (pair, None, None, "dbo.c", None)],
                                          key=str)
    accepted = accept_drift(control, catalog(spark), ignore)
    assert schema_drift(control, catalog(spark), accepted).count() == 0
    again = accept_drift(control, catalog(spark), accepted)
    assert again.count() == accepted.count()
    added = catalog(spark, [("shop", "remote", "dbo", "a", "w", "int", 9, False, False, False)])
    assert [tuple(r) for r in schema_drift(control, added, accepted).collect()] == [(pair, "dbo.a", "w", None, None)]
